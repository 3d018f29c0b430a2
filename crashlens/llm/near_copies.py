"""Groups of documents that are nearly the same.

A text is a bag of five-word runs, each weighted by how often the text has it and how rare it is
in the corpus. Consistent weighted sampling draws runs from each bag so that two bags draw the same
one with a probability equal to their weighted Jaccard similarity. Texts that agree on a band of
samples are compared with their full bags, and links of at least the wanted similarity make groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import connected_nodes
from crashlens.llm.storage import documents, stored
from crashlens.llm.words import mixed, portions, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 agree on no band of this many with a probability of 5 in a million.
BANDS = 12
BAND_SAMPLES = 2
#: Counters for document frequencies; shingles share them by hash, whatever the size of the corpus.
COUNTERS = 1 << 20
#: The rarest runs weigh this much more than those that every document has.
RARITY_SHARE = 0.25
#: Runs that are compared in one go; a larger set of candidates is dealt out in pairs of parts.
PART_SHINGLES = 4_000_000
#: Bytes of text that a task works on at a time. What it needs for them is some hundred times as much at once.
PORTION_BYTES = 1 << 18

_COUNTER_BLOCK = 1 << 12
#: A number that tells rows apart, added to tables whose ids may be missing or repeated.
_ROW = "near_copies_row"
_U64 = np.uint64
_DRAWS = 1 << 16
_RNG = np.random.default_rng(11)
_SCALE = _RNG.gamma(2, 1, _DRAWS)
_LOG_COST = np.log(_RNG.gamma(2, 1, _DRAWS))
_SHIFT = _RNG.random(_DRAWS)


def _bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different runs of each text: hashes, how often each occurs, and where texts begin."""
    runs, begin = split_words(data, offsets).shingles(SHINGLE_WORDS)
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(fresh)
    return runs[at], np.diff(np.append(at, len(runs))), np.searchsorted(text[at], np.arange(len(begin)))


def _slots(runs: np.ndarray) -> np.ndarray:
    return (runs & _U64(COUNTERS - 1)).astype(np.int64)


def _count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per counter over one task's texts, in blocks of counters."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for _, _, data, offsets in portions(batch.column(0), PORTION_BYTES):
            counts += np.bincount(_slots(_bags(data, offsets)[0]), minlength=COUNTERS)
    yield from _counter_blocks({i: c for i, c in enumerate(counts.reshape(-1, _COUNTER_BLOCK)) if c.any()})


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), dtype=np.int64)
    yield from _counter_blocks(sums)


def _counter_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    columns = [pa.array(list(blocks), pa.int32()), pa.array([c.tobytes() for c in blocks.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, names=["block", "counts"])


def rarity(docs: DataFrame) -> np.ndarray:
    """A weight for each counter, from the share of all documents that have one of its runs.

    The result has a fixed size. It reaches from 1, for runs in every document, to
    ``1 + RARITY_SHARE``: were rare runs much heavier, a few edited words would outweigh the text
    that thousands of near copies have in common.
    """
    blocks = docs.select("text").mapInArrow(_count_texts, "block int, counts binary")
    rows = blocks.repartition("block").mapInArrow(_add_counts, "block int, counts binary").collect()
    counts = np.zeros((COUNTERS // _COUNTER_BLOCK, _COUNTER_BLOCK))
    for row in rows:
        counts[row["block"]] = np.frombuffer(row["counts"], dtype=np.int64)
    total = max(docs.count(), 1)
    share = np.log((1 + total) / (1 + np.minimum(counts.ravel(), total))) / np.log(1 + total)
    return (1 + RARITY_SHARE * share).astype(np.float32)


def _samples(runs: np.ndarray, weights: np.ndarray, begin: np.ndarray, count: int) -> np.ndarray:
    """``count`` weighted samples of each bag, as hashes; every bag must have a run."""
    logs, text = np.log(weights), np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    drawn = np.empty((len(begin) - 1, count), dtype=np.uint64)
    for k in range(count):
        dice = mixed(runs + _U64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        scale = _SCALE[dice & _U64(0xFFFF)]
        shift = _SHIFT[(dice >> _U64(16)) & _U64(0xFFFF)]
        level = np.floor(logs / scale + shift)
        cost = _LOG_COST[(dice >> _U64(32)) & _U64(0xFFFF)] - scale * (level - shift + 1)
        best = np.flatnonzero(cost == np.minimum.reduceat(cost, begin[:-1])[text])
        best = best[np.searchsorted(text[best], np.arange(len(begin) - 1))]
        drawn[:, k] = mixed(dice[best] + level[best].astype(np.int64).view(np.uint64))
    return drawn


def _sketches(docs: DataFrame, weights) -> DataFrame:
    """``row, doc_id, digest, runs, bands`` per numbered row; no bands for a text without words."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs_of, bands = np.zeros(batch.num_rows, dtype=np.int64), np.zeros((batch.num_rows, BANDS), dtype=np.int64)
            for start, end, data, offsets in portions(batch.column(3), PORTION_BYTES):
                runs, often, begin = _bags(data, offsets)
                size = np.diff(begin)
                runs_of[start:end] = size
                if not len(runs):
                    continue
                held = np.flatnonzero(size)
                drawn = _samples(runs, often * weights.value[_slots(runs)], np.append(begin[held], len(runs)), BANDS * BAND_SAMPLES)
                band = np.zeros((len(held), BANDS), dtype=np.uint64)
                for k in range(BAND_SAMPLES):
                    band = mixed(band + drawn[:, k::BAND_SAMPLES])
                bands[start + held] = (band + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            filled = np.where(runs_of > 0, BANDS, 0)
            listed = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(filled)]), pa.int32()), pa.array(bands[runs_of > 0].ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(runs_of), listed], names=["row", "doc_id", "digest", "runs", "bands"]
            )

    rows = docs.select(F.col(_ROW).alias("row"), F.col("doc_id").cast("long"), F.unhex(F.md5("text")).alias("digest"), "text")
    return rows.mapInArrow(sketch, "row long, doc_id long, digest binary, runs long, bands array<long>")


def _candidates(texts: DataFrame) -> DataFrame:
    """Sets of texts to compare: ``digest, node, sets``, the sets each text is in.

    Bands with the same members make one set. A set with very many runs is cut into parts, and
    each pair of parts is a set of its own, so that any two members still meet.
    """
    members = texts.select("digest", "node", "runs", F.explode("bands").alias("band"))
    bands = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.ceil(F.sum("runs") / PART_SHINGLES).cast("int").alias("parts"),
    )
    sets = members.join(bands.where(F.col("size") > 1), "band").select("digest", "node", "members", "size", "parts").distinct()
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = sets.withColumn("own", own).withColumn("other", other)
    # With several parts, a pair of different parts also compares the members of each part.
    met = met.where((F.col("parts") == 1) | (F.col("own") != F.col("other")))
    pair = F.xxhash64("members", "size", F.least("own", "other"), F.greatest("own", "other"))
    return met.groupBy("digest", "node").agg(F.collect_set(pair).alias("sets"))


def linked(hashes: list[np.ndarray], weights: list[np.ndarray], least: float) -> np.ndarray:
    """For each bag, the first bag that it is linked to, directly or through others.

    One bag at a time is compared with all. Once only one group has members that were not compared
    yet, no further link can change the groups, so close groups need few comparisons.
    """
    count = len(hashes)
    size = np.array([len(h) for h in hashes])
    text = np.repeat(np.arange(count), size)
    runs, weight = np.concatenate(hashes), np.concatenate(weights)
    total = np.bincount(text, weight, minlength=count)
    begin = np.concatenate([[0], np.cumsum(size)])
    group, waiting = np.arange(count), np.ones(count, dtype=bool)
    while True:
        left = np.bincount(group[waiting], minlength=count)
        if np.count_nonzero(left) < 2:
            return group
        # The smallest open group is closed first; the largest one then never needs to be.
        chosen = np.flatnonzero(left)[np.argmin(left[left > 0])]
        at = int(np.flatnonzero(waiting & (group == chosen))[0])
        waiting[at] = False
        own, own_weight = runs[begin[at] : begin[at + 1]], weight[begin[at] : begin[at + 1]]
        place = np.minimum(np.searchsorted(own, runs), len(own) - 1)
        same = own[place] == runs
        shared = np.bincount(text[same], np.minimum(weight[same], own_weight[place[same]]), minlength=count)
        near = np.unique(group[shared >= least * (total + total[at] - shared)])
        group[np.isin(group, near)] = near[0]


def _links(docs: DataFrame, candidates: DataFrame, weights, least: float) -> DataFrame:
    """``high, low``: texts that belong together, from full comparisons within each set."""

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in portions(batch.column(2), PORTION_BYTES):
                runs, often, begin = _bags(data, offsets)
                heavy = (often * weights.value[_slots(runs)]).astype(np.float32)
                short = (runs >> _U64(32)).astype(np.uint32)
                packed = [short[a:b].tobytes() + heavy[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], batch.column(1)[start:end], pa.array(packed, pa.binary())],
                    names=["node", "sets", "bag"],
                )

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes)
        packed = [np.frombuffer(b.as_buffer(), dtype=np.uint32) for b in table["bag"]]
        halves = [(p[: len(p) // 2], p[len(p) // 2 :].view(np.float32)) for p in (packed[i] for i in order)]
        group = linked([h for h, _ in halves], [w for _, w in halves], least)
        moved = group != np.arange(len(group))
        return pa.table({"high": nodes[order][moved], "low": nodes[order][group[moved]]})

    text = docs.select(F.unhex(F.md5("text")).alias("digest"), "text").groupBy("digest").agg(F.first("text").alias("text"))
    wanted = candidates.join(text, "digest").select("node", "sets", "text")
    dealt = wanted.mapInArrow(bags, "node long, sets array<long>, bag binary")
    return dealt.select("node", "bag", F.explode("sets").alias("set")).groupBy("set").applyInArrow(compare, "high long, low long")


def group_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size, kept``, one row per row of ``docs``.

    Documents with a link of at least ``similarity``, or a chain of such links, have the same
    ``class_id``: the smallest id among them. That document is kept; of rows that repeat it, one.
    NULL texts and texts without words are like no other text. Texts of fewer than five words are
    compared as one run. Rows without an id come last in their class. Only ``doc_id`` and
    ``text`` are read.
    """
    return _grouped(docs.withColumn(_ROW, F.monotonically_increasing_id()), similarity).drop("row")


def _grouped(docs: DataFrame, similarity: float) -> DataFrame:
    """What ``group_near_copies`` returns, with the ``row`` that each line is about."""
    weights = docs.sparkSession.sparkContext.broadcast(rarity(docs))
    sketches = stored(_sketches(docs, weights), "sketches")
    worded = sketches.where("runs > 0")
    texts = worded.groupBy("digest").agg(F.min("row").alias("node"), F.max("runs").alias("runs"), F.first("bands").alias("bands"))
    texts = stored(texts, "different-texts")
    roots = connected_nodes(_links(docs, stored(_candidates(texts), "candidates"), weights, similarity))
    rooted = texts.select("digest", "node").join(roots, "node", "left")
    rooted = rooted.select("digest", F.coalesce("root", "node").alias("class"))
    placed = worded.select("row", "doc_id", "digest").join(rooted, "digest").select("row", "doc_id", "class")
    placed = placed.unionByName(sketches.where("runs = 0").select("row", "doc_id", F.col("row").alias("class")))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    classes = placed.groupBy("class").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("class_size"))
    # Joined from storage, not from the grouping, the rows of a very large class go to several tasks.
    return placed.join(stored(classes, "classes"), "class").select(
        "row", "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept")
    )


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns kept.

    The one with the smallest id stays. Rows are told apart by a number of their own, so ids may
    be missing or repeated.
    """
    # Stored, as the numbers could be others if ``docs`` were computed again.
    numbered = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-rows")
    gone = _grouped(numbered, similarity).where(~F.col("kept")).select(F.col("row").alias(_ROW))
    return numbered.join(gone, _ROW, "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(documents(spark, folder))
