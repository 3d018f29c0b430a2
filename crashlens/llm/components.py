"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.storage import stored


def _relinked(links: DataFrame, upwards: bool) -> DataFrame:
    """Ties neighbours to the smallest node they share.

    Upwards, each node hands its smallest neighbour to the neighbours above it; otherwise to those
    below it and to itself. Neither step changes what is connected.
    """
    if upwards:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        near = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    else:
        near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = near.join(least, "node")
    if upwards:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where(F.col("high") > F.col("low")).distinct()


def connected_nodes(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``high, low``: numbers, ``high > low``) except
    the smallest of each component, which is the root of the others."""

    def state(table: DataFrame) -> tuple:
        sums = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        return tuple(sums)

    links = stored(links.distinct(), "links")
    before = state(links)
    while before[0]:
        links = stored(_relinked(_relinked(links, upwards=True), upwards=False), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
