"""crashlens: road-crash analytics on Spark DataFrames.

The package answers questions about police crash extracts (vehicles, persons, charges, damaged
property, licence endorsements and restrictions) with lazy, parameterised DataFrame plans.

Layout:

* ``crashlens.schemas``   declared columns and keys of the six extracts
* ``crashlens.sources``   loading extracts (Parquet, headed CSV) and writing CSV reports
* ``crashlens.functions`` column expressions: predicates, text normalisation, parsers
* ``crashlens.operators`` domain-free operators: dedupe, counts over joins, top-k, rank ranges
* ``crashlens.plans``     the analyses themselves, the report batch and data-quality checks
* ``crashlens.streaming`` Structured Streaming versions of the running aggregates
"""

from crashlens.sources.tables import CrashTables, crash_tables

__all__ = ["CrashTables", "crash_tables"]
