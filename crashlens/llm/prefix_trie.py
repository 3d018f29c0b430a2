"""What conversations have in common from their start on, as a tree.

A node is a sequence of first turns, and every conversation that starts with it is a member. Totals over
whole subtrees come from parallel tree contraction: rounds that take off all leaves (rake) and shorten
chains of single children (compress), then go back over the shortened chains. The number of rounds grows with
the logarithm of the number of nodes, however long the conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

_NO_MEMBER = hashlib.sha256(b"").hexdigest()


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, key, before, size`` per turn: names of the sequences up to it and before it.

    A name combines a 128-bit hash of every turn and its place. Turns are sorted over all tasks and
    places are counted within a task first, so a very long conversation is shared out as well.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", *text).withColumn("digest", F.md5(F.to_json(F.struct("role", "text"))))
    rows = rows.select("conv_id", "turn", "digest", F.octet_length("text").cast("long").alias("size"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    numbered = stored(numbered.withColumn("part", F.shiftright("row", 33)), "ordered-turns")

    own = Window.partitionBy("part", "conv_id").orderBy("row")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lengths = numbered.groupBy("part", "conv_id").agg(F.count(F.lit(1)).alias("length"))
    starts = lengths.select("part", "conv_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start"))
    placed = numbered.withColumn("place", F.row_number().over(own)).join(starts, ["part", "conv_id"])
    placed = placed.withColumn("depth", F.col("start") + F.col("place"))
    for name in ("a", "b"):
        placed = placed.withColumn(name, F.xxhash64(F.lit(name), "depth", "digest"))
    sums = placed.groupBy("part", "conv_id").agg(F.bit_xor("a").alias("sum_a"), F.bit_xor("b").alias("sum_b"))
    zero = F.lit(0).cast("long")
    before = sums.select(
        "part", "conv_id", *[F.coalesce(F.bit_xor(f"sum_{n}").over(earlier), zero).alias(f"before_{n}") for n in ("a", "b")]
    )
    up_to = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = placed.join(before, ["part", "conv_id"])
    for name in ("a", "b"):
        hashed = hashed.withColumn(f"upto_{name}", F.bit_xor(name).over(up_to).bitwiseXOR(F.col(f"before_{name}")))
    key = F.struct(F.col("upto_a").alias("a"), F.col("upto_b").alias("b"))
    parent = F.struct(F.col("upto_a").bitwiseXOR(F.col("a")).alias("a"), F.col("upto_b").bitwiseXOR(F.col("b")).alias("b"))
    return hashed.select("conv_id", "depth", key.alias("key"), parent.alias("before"), "size")


def _digests(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; its rows follow each other, in the order of ids."""
    node, running = None, None

    def done() -> pa.RecordBatch:
        columns = [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([running.hexdigest()])]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "ends_sha256"])

    for batch in rows:
        for first, depth, member in zip(*(column.to_pylist() for column in batch.columns)):
            if (first, depth) == node:
                running.update(b",%d" % member)
                continue
            if node is not None:
                yield done()
            node, running = (first, depth), hashlib.sha256(b"%d" % member)
    if node is not None:
        yield done()


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` with each of ``values`` (numbers) summed over the node and everything below it.

    ``nodes`` has a unique ``node``, the ``parent`` it hangs on (NULL for a root) and the values. Parents may
    have any number of children: these are combined before they are sent.
    """

    def add(*columns: list[str]) -> list[Column]:
        return [reduce(Column.__add__, map(F.col, same)) for same in zip(*columns)]

    def named(prefix: str) -> list[str]:
        return [f"{prefix}_{v}" for v in values]

    # ``sum`` is the node's own value with all that was raked into it. ``way`` is what stood
    # between the node and its present parent, and is handed over together with the node's total.
    zeros = [F.lit(0).cast("long").alias(w) for w in named("way")]
    sums = [F.col(v).cast("long").alias(s) for v, s in zip(values, named("sum"))]
    parent = F.col("parent").cast(nodes.schema["node"].dataType).alias("parent")
    active = stored(nodes.select("node", parent, *sums, *zeros), "tree")
    finished, chains, turn = [], [], 0
    while not active.isEmpty():
        children = active.where(F.col("parent").isNotNull()).groupBy("parent").agg(F.count(F.lit(1)).alias("children"))
        known = active.join(children.withColumnRenamed("parent", "node"), "node", "left")
        known = stored(known, "tree-known")
        leaf = F.col("children").isNull()
        finished.append(known.where(leaf).select("node", *[F.col(s).alias(v) for s, v in zip(named("sum"), values)]))
        # Rake: leaves hand their totals to their parents. What is left of a parent's children is counted.
        handed = [F.sum(F.when(leaf, total)).alias(g) for total, g in zip(add(named("sum"), named("way")), named("got"))]
        stay = F.when(~leaf, F.col("node"))
        raked = known.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
            *handed, F.count(stay).alias("staying"), F.min(stay).alias("only")
        )
        got = [(F.col(s) + F.coalesce(g, F.lit(0))).alias(s) for s, g in zip(named("sum"), named("got"))]
        inner = known.where(~leaf).join(raked, "node").select("node", "parent", *got, *named("way"), "staying", "only")
        # Compress: a node with one child steps aside if its lot, drawn anew in each round, is lower than that of
        # its child and that of its parent, so never two in a row. Its child then hangs on its parent.
        turn += 1
        own, below, above = (F.xxhash64(c, F.lit(turn)) for c in ("node", "only", "parent"))
        aside = (F.col("staying") == 1) & F.col("parent").isNotNull() & (own < below) & (own < above)
        inner = stored(inner.withColumn("aside", F.coalesce(aside, F.lit(False))), "tree-inner")
        skipped = inner.where("aside").select(
            F.col("only").alias("node"), F.col("node").alias("over"), F.col("parent").alias("upper"),
            *[F.col(s).alias(o) for s, o in zip(named("sum"), named("own"))],
            *[F.col(w).alias(m) for w, m in zip(named("way"), named("more"))],
        )
        moved = stored(inner.where("NOT aside").drop("staying", "only", "aside").join(skipped, "node", "left"), "tree-moved")
        # The total of a node that stepped aside is its own sum, its child's total and the way between them.
        chain = moved.where(F.col("over").isNotNull())
        chains.append(chain.select("node", "over", *[c.alias(v) for c, v in zip(add(named("own"), named("way")), values)]))
        zero = F.lit(0)
        ways = [
            (F.col(w) + F.coalesce(o, zero) + F.coalesce(m, zero)).alias(w)
            for w, o, m in zip(named("way"), named("own"), named("more"))
        ]
        active = moved.select("node", F.coalesce("upper", "parent").alias("parent"), *named("sum"), *ways)
    # Re-expand: the chains come back in reverse order, when their lower ends have totals.
    empty = nodes.select("node", *[F.col(v).cast("long").alias(v) for v in values]).limit(0)
    totals = reduce(DataFrame.union, finished, empty)
    for chain in reversed(chains):
        if not chain.isEmpty():
            below = totals.toDF("node", *named("below")).join(chain, "node")
            total = [c.alias(v) for c, v in zip(add(named("below"), values), values)]
            totals = totals.union(stored(below.select(F.col("over").alias("node"), *total), "tree-chains"))
    return totals


def prefix_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row for each different sequence of first turns, from the empty one on.

    ``conversations`` lists every ``conv_id``, also those without turns. ``turns`` has ``conv_id, turn, role,
    text``; a NULL role or text is empty, turns are in the order of ``turn`` (NULL first), and equal ones in
    an order that only depends on their contents. Rows without a ``conv_id`` are left out.

    ``conv_id``: the node's smallest member, which names the node together with ``depth``.
    ``parent_conv_id``: the same of its parent. ``n_convs``, ``n_children``: members and children.
    ``n_leaves``: nodes without children in its subtree. ``saved_tokens``: bytes of text that need not be stored or
    computed again, as members share them, in its subtree. ``ends_sha256``: digest of the ids of members that end there.
    """
    members = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
    own = turns.where(F.col("conv_id").isNotNull()).withColumn("conv_id", F.col("conv_id").cast("long"))
    steps = stored(_prefixes(own), "prefixes")
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("a"), zero.alias("b"))
    root = members.select("conv_id", zero.alias("depth"), start.alias("key"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("before"), zero.alias("size"))
    steps = steps.unionByName(root)
    nodes = stored(
        steps.groupBy("depth", "key").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("before").alias("before"), F.first("size").alias("size")
        ),
        "trie-nodes",
    )
    upper = nodes.select(F.col("depth").alias("above"), F.col("key").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    hung = nodes.withColumn("above", F.col("depth") - 1).join(upper, ["above", "before"], "left")
    children = hung.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), F.col("above").alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    hung = stored(hung.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]), "trie-parents")

    node = F.struct("conv_id", "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), F.col("above").alias("depth")))
    tree = hung.select(
        node.alias("node"), parent.alias("parent"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")

    last = steps.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"), F.max("depth").alias("depth"))
    ends = last.withColumnRenamed("conv_id", "member").join(nodes.select("key", "depth", "conv_id"), ["key", "depth"])
    sorted_ends = ends.select("conv_id", "depth", "member").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    digests = sorted_ends.mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    named = hung.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children").join(totals, ["conv_id", "depth"])
    return named.join(digests, ["conv_id", "depth"], "left").fillna(_NO_MEMBER, ["ends_sha256"])
