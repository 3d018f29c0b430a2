"""Sets of items that often occur together, with exact counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.sources.workspace import fresh_folder


def frequent_sets(baskets: DataFrame, items: str, measures: dict[str, Column], least: Column) -> DataFrame:
    """Every set of one or more items that enough baskets contain, with ``measures`` over those baskets.

    The column ``items`` of ``baskets`` is an array of different items in ascending order. ``measures``
    names aggregates of the other columns; ``least`` is a test on their values that every part of a set
    has to pass if the set does, as a least number of baskets is. Combine equal baskets beforehand.

    Sets grow by one item at a time, always by one that sorts after their last, so each is reached once.
    A basket goes on only with those of its sets that passed, so a step has at most as many rows as the
    baskets have passing sets in them, times the items left. Each step is stored and computed once.
    """
    others = [c for c in baskets.columns if c != items]
    later = F.filter("rest", lambda x: x > F.col("item"))

    def stored(df: DataFrame) -> DataFrame:
        path = fresh_folder(df.sparkSession, "frequent-sets")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    single = baskets.select(*others, F.explode(items).alias("item"), F.col(items).alias("rest"))
    grown = stored(single.select(*others, F.array("item").alias("found"), later.alias("rest")))
    levels = []
    while True:
        passed = stored(grown.groupBy("found").agg(*[c.alias(n) for n, c in measures.items()]).where(least))
        levels.append(passed)
        if passed.isEmpty():
            return reduce(DataFrame.union, levels).withColumnRenamed("found", items)
        kept = grown.where(F.size("rest") > 0).join(passed.select("found"), "found", "left_semi")
        longer = kept.select(*others, "found", F.explode("rest").alias("item"), "rest").select(
            *others, F.concat("found", F.array("item")).alias("found"), later.alias("rest")
        )
        # A set can only pass if the part without its first item did.
        part = passed.select(F.col("found").alias("part"))
        grown = stored(longer.join(part, F.slice("found", 2, F.size("found") - 1) == F.col("part"), "left_semi"))
