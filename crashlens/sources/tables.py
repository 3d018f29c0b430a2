"""The six crash extracts as one lazily loaded set of DataFrames.

Every analysis takes ``(spark, source)``, where ``source`` is either a folder holding
``crash_units.parquet`` and its siblings or a ``CrashTables`` built from DataFrames already at hand.
A table is read the first time an analysis asks for it, so an analysis over units alone never
touches the other five extracts. Reading Parquet keeps Catalyst's column pruning and predicate
pushdown: each analysis reads only the columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from crashlens import schemas


@dataclass
class CrashTables:
    """Named access to the six extracts.

    Either ``folder`` is set and tables are read from ``{folder}/{name}.parquet`` on first use, or
    the DataFrames are given directly in ``frames``.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._given = frozenset(self.frames)

    def path(self, name: str) -> str | None:
        """Where a table is read from; None if its DataFrame was given, which may be any query."""
        return None if name in self._given or self.folder is None else f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            path = self.path(name)
            if path is None:
                raise KeyError(f"table {name} was not supplied")
            self.frames[name] = self.spark.read.parquet(path)
        return self.frames[name]

    @property
    def units(self) -> DataFrame:
        return self.table(schemas.UNITS)

    @property
    def persons(self) -> DataFrame:
        return self.table(schemas.PERSONS)

    @property
    def charges(self) -> DataFrame:
        return self.table(schemas.CHARGES)

    @property
    def damages(self) -> DataFrame:
        return self.table(schemas.DAMAGES)

    @property
    def endorsements(self) -> DataFrame:
        return self.table(schemas.ENDORSEMENTS)

    @property
    def restrictions(self) -> DataFrame:
        return self.table(schemas.RESTRICTIONS)


def crash_tables(spark: SparkSession, source: "str | CrashTables | dict[str, DataFrame]") -> CrashTables:
    """Normalise an analysis' ``source`` argument to a ``CrashTables``."""
    if isinstance(source, CrashTables):
        return source
    if isinstance(source, dict):
        return CrashTables(spark, frames=dict(source))
    return CrashTables(spark, folder=str(source))
