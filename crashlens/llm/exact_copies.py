"""Groups of documents with identical text, found by naming blocks instead of comparing texts.

Texts are cut into blocks of fixed size. Equal blocks get the same integer name, different blocks
different ones; then each pair of neighbouring names is named the same way, and so on, until one
name is left for each document. Two documents have the same number of passes and the same last
name exactly when their texts are the same: no step relies on a hash being free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import documents, stored

BLOCK_BYTES = 4096
#: A block that occurs more often than this is named in several portions.
PORTION_ROWS = 10_000


def _frequent_blocks(blocks: DataFrame, portion_rows: int) -> DataFrame:
    """Hashes of blocks that fill more than one portion, and the portions each needs."""
    counts = stored(blocks.groupBy(F.xxhash64("block").alias("hash")).count(), "block-counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")).first()["n"]
    rows = max(portion_rows, total // 100_000)
    return counts.where(F.col("count") > rows).select("hash", F.ceil(F.col("count") / rows).alias("portions"))


def _name_blocks(blocks: DataFrame, portion_rows: int) -> DataFrame:
    """``blocks`` with ``name``: the smallest position (``at``) of an equal block."""
    # At most 100,000 hashes pass the threshold above, whatever the number of blocks.
    frequent = F.broadcast(_frequent_blocks(blocks, portion_rows))
    dealt = (
        blocks.withColumn("hash", F.xxhash64("block"))
        .join(frequent, "hash", "left")
        .withColumn("portion", F.when(F.col("portions").isNotNull(), F.pmod("at", "portions")).otherwise(0))
    )
    same = Window.partitionBy("block", "portion")
    named = dealt.withColumn("name", F.min("at").over(same))
    leads = F.col("portions").isNotNull() & (F.col("name") == F.col("at"))
    named = stored(named.withColumn("lead", F.when(leads, F.col("block"))).drop("block", "hash", "portion"), "block-names")
    # The portions of one block agree on a name: one row per portion, bounded like the hashes.
    agreed = (
        named.where(F.col("lead").isNotNull())
        .groupBy("lead")
        .agg(F.min("name").alias("first"), F.collect_list("name").alias("names"))
        .select("first", F.explode("names").alias("name"))
    )
    return (
        named.join(F.broadcast(agreed), "name", "left")
        .withColumn("name", F.coalesce("first", "name"))
        .drop("first", "lead", "portions")
    )


def _name_pairs(nodes: DataFrame) -> DataFrame:
    """The next pass: each pair of neighbours becomes one node with a name of its own."""
    even = F.col("place") % 2 == 0
    pairs = nodes.groupBy("row", F.floor(F.col("place") / 2).alias("place"), F.ceil(F.col("n") / 2).alias("n")).agg(
        F.max(F.when(even, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
        F.min("at").alias("at"),
    )
    # Stored, so that the join can split the rows of a pair that very many texts have.
    names = stored(pairs.groupBy("left", "right").agg(F.min("at").alias("name")), "names-of-pairs")
    return stored(pairs.join(names, ["left", "right"]).select("row", "place", "n", "at", "name"), "pair-names")


def group_identical(
    docs: DataFrame,
    key: str = "doc_id",
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
    portion_rows: int = PORTION_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: which document stays for its text.

    Returns ``<key>, keep_id, group_size, kept, text_sha256``. Of rows with equal text the one
    with the largest key stays; a NULL key loses to any other, and of rows that repeat the same
    key and text one stays. NULL text counts as empty, and empty texts are equal to each other.
    Only ``key`` and ``text`` are read, so other columns may have any name.
    """
    value = F.col(text) if isinstance(text, str) else text
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).alias("key"),
        F.coalesce(value.cast("binary"), F.lit("").cast("binary")).alias("bytes"),
    ).withColumn("n", F.greatest(F.lit(1), F.ceil(F.length("bytes") / block_bytes)))
    size = F.lit(block_bytes)
    cut = F.transform(
        F.sequence(F.lit(0), (F.col("n") - 1).cast("int")), lambda i: F.substring(F.col("bytes"), i * size + 1, size)
    )
    blocks = rows.select("row", "key", "n", F.sha2("bytes", 256).alias("sha"), F.posexplode(cut).alias("place", "block"))
    first = F.col("place") == 0
    blocks = blocks.select(
        "row", "n", "place", "block",
        F.monotonically_increasing_id().alias("at"),
        F.when(first, F.col("key")).alias("key"),
        F.when(first, F.col("sha")).alias("sha"),
    )
    named = stored(_name_blocks(blocks, portion_rows), "documents-named")
    whole = named.where(F.col("n") == 1).select("row", F.lit(0).alias("passes"), "name")
    nodes = named.where(F.col("n") > 1).select("row", "place", "n", "at", "name")
    left = named.agg(F.max("n").alias("n")).first()["n"] or 1
    passes = 0
    while left > 1:
        passes, left = passes + 1, -(-left // 2)
        nodes = _name_pairs(nodes)
        whole = whole.unionByName(nodes.where(F.col("n") == 1).select("row", F.lit(passes).alias("passes"), "name"))
        nodes = nodes.where(F.col("n") > 1)
    texts = named.where(F.col("place") == 0).select("row", "key", "sha").join(whole, "row")
    groups = texts.groupBy("passes", "name").agg(
        F.max(F.struct("key", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    # Joined from storage, not from the grouping, the rows of one very common text go to several tasks.
    groups = stored(groups, "equal-texts")
    return texts.join(groups, ["passes", "name"]).select(
        F.col("key").alias(key),
        F.col("keep.key").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return group_identical(documents(spark, folder))
