"""Ranking operators: top-k, rank ranges, top per group and data-dependent top-value filters.

Every ranking here is total: callers order by the measure and then by the key, with NULL placed
last explicitly, so ties are broken the same way on every run and every engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.sources.workspace import fresh_folder


def descending(measure: str, *keys: str) -> list[Column]:
    """Order by ``measure`` descending, then each key ascending, NULL last throughout."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; ties at the cut are decided by the order itself.

    Planned as ``TakeOrderedAndProject``: every task keeps its own best ``k`` rows and only those
    reach the final merge, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Add a 1-based position under ``order``, distinct for tied rows.

    A global position needs every row in one ordered sequence, so apply it only to results whose
    size is bounded (after a top-k, or to a list of state codes), never to a raw extract.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position under ``order`` to a relation of any size, without one big task.

    The rows are range-partitioned, sorted within each partition and stored once in the scratch
    folder with their partition and their place in it. The sizes of all earlier partitions, a table
    with one row per partition, are then added to the place. Both are read from the stored rows, so
    they agree on where each row is.
    """
    low_bits = (1 << 33) - 1
    # Without a fixed count, adaptive execution sizes the range exchange to the data.
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = (
        spread.sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33))
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit(low_bits)))
    )
    path = fresh_folder(df.sparkSession, "ranked")
    placed.write.parquet(path)
    ranged = df.sparkSession.read.schema(placed.schema).parquet(path)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = ranged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_local") + 1).cast("int").alias(name)
    return joined.select(*df.columns, position)


def rank_slice(
    df: DataFrame, order: Sequence[Column], first: int, last: int, rank: str | None = None
) -> DataFrame:
    """Rows ranked ``first`` to ``last`` (1-based, inclusive) under ``order``.

    Uses offset and limit over a sorted relation, which Spark plans as a top-``last`` selection;
    with ``rank`` set, the position is added as a column.
    """
    sliced = df.orderBy(*order).offset(first - 1).limit(last - first + 1)
    if rank is None:
        return sliced
    return number_rows(sliced, order, rank, start=first).select(rank, *df.columns)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 1, rank: str | None = None
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``.

    Spark plans the rank filter as a ``WindowGroupLimit`` on both sides of the shuffle, so each
    task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)
    return ranked if rank else ranked.drop(name)


def top_values(df: DataFrame, column: str, k: int, where: Column | None = None) -> DataFrame:
    """The ``k`` most frequent values of ``column`` (count descending, value ascending)."""
    rows = df if where is None else df.where(where)
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, descending("count", column), k)


def keep_top_values(df: DataFrame, column: str, top: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the values listed in ``top``.

    ``top`` comes from ``top_values`` and so holds at most ``k`` rows: that proven bound is what
    makes the broadcast safe. The filter stays inside one lazy plan as a semi join; nothing is
    collected to the driver.
    """
    return df.join(F.broadcast(top.select(column)), column, "left_semi")
