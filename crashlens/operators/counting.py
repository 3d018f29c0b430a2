"""Counting operators: row counts, frequency tables and counts over many-to-many joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(test: Column) -> Column:
    """Aggregate: rows for which ``test`` is true (NULL counts as false), as bigint."""
    return F.count(F.when(test, F.lit(1))).cast("long")


def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    """A one-row table with the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def frequency_table(df: DataFrame, columns: "str | Sequence[str]", name: str = "count") -> DataFrame:
    """Rows per distinct value (or combination); NULL is a group of its own."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def count_over_join(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    key: "str | Sequence[str]",
    name: str = "count",
) -> DataFrame:
    """Rows of the inner equi-join of all sides on ``key``, counted per group, with multiplicity.

    ``sides`` lists each input with the columns it contributes to the grouping. The result equals
    ``joined.groupBy(all group columns).count()`` of the plain join, but the join never produces
    the pairs: each side is first reduced to a count per key and group (with map-side partial
    aggregation), the reduced sides are joined, and the products of the counts are summed. A crash
    with 90 units and 90 persons yields one row per side instead of 8,100 pairs, and a key holding
    a large share of all rows shrinks to a handful of rows before any shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = []
    groups: list[str] = []
    for i, (df, group_cols) in enumerate(sides):
        gcols = list(group_cols)
        groups.extend(gcols)
        counted.append(df.groupBy(*keys, *gcols).agg(F.count(F.lit(1)).alias(f"_n{i}")))
    joined = counted[0]
    for other in counted[1:]:
        joined = joined.join(other, keys, "inner")
    # Products are formed in 38-digit decimals: three per-crash counts of a huge crash can
    # exceed 64 bits even when the group's total is representable.
    product: Column = F.col("_n0").cast("decimal(38,0)")
    for i in range(1, len(counted)):
        product = product * F.col(f"_n{i}").cast("decimal(38,0)")
    return joined.groupBy(*groups).agg(F.sum(product).cast("long").alias(name))
