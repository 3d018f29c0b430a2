"""The best documents for many queries at once, by the words they share.

Queries have words in common, and often whole sets of words. The sets are mined from the queries and
arranged in a graph: a node is the sum of two others, and at the bottom stand single words. For a
document, each node is added up once, however many queries build on it.

Documents are split into words once. What is kept of each is how often it has the words of the queries.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import documents, stored
from crashlens.llm.words import portions, split_words

TOP = 50
#: Words of queries that are searched for in one pass over the documents; more take more passes.
BLOCK_WORDS = 200_000

_BETWEEN = np.zeros(256, dtype=bool)
_BETWEEN[:128] = [not chr(byte).isalnum() for byte in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CELLS = 1 << 22  # numbers in the table of sums that a task works on
_LAST = np.iinfo(np.int64).max  # stands for a missing document id


def _terms(data: np.ndarray, offsets: np.ndarray):
    """Words of letters and digits; only A to Z are lower-cased, and any other script is all letters."""
    return split_words(_LOWER[data], offsets, _BETWEEN)


@dataclass
class SharedSums:
    """How to add up many sets of numbers. Symbols below ``words`` are words; symbol ``words + i`` is the
    sum of the two symbols ``pairs[i]``; a query is the sum of the symbols ``queries[q]``."""

    words: int
    pairs: list[tuple[int, int]]
    queries: list[list[int]]

    @classmethod
    def mine(cls, sets: list[set[int]], words: int) -> SharedSums:
        """Joins pairs of symbols that several sets have, until no pair is left in two of them.

        Symbols of similar frequency are tried together: what always occurs together is equally
        frequent, so such words meet at once.
        """
        sets, pairs = [set(s) for s in sets], []
        while True:
            having = defaultdict(list)
            for number, own in enumerate(sets):
                for symbol in own:
                    having[symbol].append(number)
            place = {s: (-len(having[s]), having[s][:2], s) for s in having}
            met = Counter()
            for own in sets:
                ordered = sorted((s for s in own if len(having[s]) > 1), key=place.__getitem__)
                met.update(zip(ordered, ordered[1:]))
            used: set[int] = set()
            for (a, b), often in sorted(met.items(), key=lambda item: (-item[1], item[0])):
                if often < 2 or a in used or b in used:
                    continue
                used |= {a, b}
                pairs.append((a, b))
                for number in set(having[a]).intersection(having[b]):
                    sets[number] -= {a, b}
                    sets[number].add(words + len(pairs) - 1)
            if not used:
                return cls(words, pairs, [sorted(s) for s in sets])

    def add(self, table: np.ndarray) -> np.ndarray:
        """Sums per query and document; ``table[word, document]`` has room for all symbols and is filled."""
        for i, (a, b) in enumerate(self.pairs, self.words):
            np.add(table[a], table[b], out=table[i])
        return np.stack([table[own].sum(axis=0) for own in self.queries])


@dataclass
class Best:
    """The best documents of each query so far, highest score first, then smallest id."""

    top: int
    query: np.ndarray
    score: np.ndarray
    doc: np.ndarray

    @classmethod
    def none(cls, top: int) -> Best:
        return cls(top, *(np.zeros(0, dtype=np.int64) for _ in range(3)))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores[query, document]``; a score of 0 is no hit."""
        least, last = np.zeros(len(scores), dtype=np.int64), np.full(len(scores), _LAST)
        full = np.flatnonzero(np.bincount(self.query, minlength=len(scores)) == self.top)
        ends = np.searchsorted(self.query, full, side="right") - 1
        least[full], last[full] = self.score[ends], self.doc[ends]
        if len(docs) > self.top:
            here = np.partition(scores, -self.top, axis=1)[:, -self.top]
            last[here > least] = _LAST
            least = np.maximum(least, here)
        query, at = np.nonzero((scores >= least[:, None]) & (scores > 0))
        score, doc = scores[query, at], docs[at]
        good = (score > least[query]) | (doc <= last[query])
        parts = zip((self.query, self.score, self.doc), (query[good], score[good], doc[good]))
        query, score, doc = (np.concatenate(part) for part in parts)
        order = np.lexsort((doc, -score, query))
        query = query[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < self.top
        self.query, self.score, self.doc = query[kept], score[order][kept], doc[order][kept]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, size, words, times``: a document's number of words, and those of ``vocabulary`` that it has.

    ``vocabulary`` holds ascending hashes. Documents without any word are left out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in portions(batch.column(1)):
                words = _terms(data, offsets)
                hashes = words.hashes()
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                text = np.searchsorted(words.first, known, side="right") - 1
                cells, times = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                begin = np.searchsorted(cells, np.arange(end - start + 1) * len(vocabulary))
                found = pa.array((cells % len(vocabulary)).astype(np.int32)), pa.array(times.astype(np.int32))
                lists = [pa.ListArray.from_arrays(pa.array(begin, pa.int32()), values) for values in found]
                counted = pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], pa.array(words.counts()), *lists], names=["doc_id", "size", "words", "times"]
                )
                yield counted.filter(pa.array(words.counts() > 0))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, size long, words array<int>, times array<int>")


def _search_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``query, score, doc_id``: the best documents for each of ``texts``, from each task."""
    words = _terms(*_joined(texts))
    vocabulary, place = np.unique(words.hashes(), return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "query int, score long, doc_id long")
    sets = [set(place[a:b].tolist()) for a, b in zip(words.first[:-1], words.first[1:])]
    counted = stored(_word_counts(docs, vocabulary), "query-words")
    texts_held, all_words = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        held[row["word"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * texts_held + 2) / (2 * held + 1))).astype(np.int64)
    # Bounded by the words of a block.
    plan = docs.sparkSession.sparkContext.broadcast(SharedSums.mine(sets, len(vocabulary)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, best = plan.value, Best.none(top)
        symbols = sums.words + len(sums.pairs)
        step = max(16, _CELLS // symbols)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                size = batch.column(1).to_numpy()
                longer = 100 - 50 + 50 * size * texts_held // all_words
                word, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
                table = np.zeros((symbols, batch.num_rows), dtype=np.int64)
                table[word, doc] = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * longer[doc]))
                best.add(sums.add(table), batch.column(0).fill_null(_LAST).to_numpy())
        columns = [pa.array(best.query.astype(np.int32)), pa.array(best.score), pa.array(best.doc)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "score", "doc_id"])

    return counted.mapInArrow(search, "query int, score long, doc_id long")


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [text.encode() for text in texts]
    ends = np.cumsum([0, *map(len, encoded)])
    return np.frombuffer(b"".join(encoded), dtype=np.uint8), ends


def _blocks(queries: DataFrame, key: str) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts of the queries in blocks of about ``BLOCK_WORDS`` words. Texts of one key are joined."""
    keys, texts, room = [], [], BLOCK_WORDS
    for row in queries.select(key, F.col("text").cast("string")).orderBy(F.col(key).asc_nulls_first()).toLocalIterator():
        text = row[1] or ""
        if keys and row[0] == keys[-1]:
            texts[-1] += " " + text
        else:
            if room <= 0:
                yield keys, texts
                keys, texts, room = [], [], BLOCK_WORDS
            keys.append(row[0])
            texts.append(text)
        room -= len(text.split())
    if keys:
        yield keys, texts


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", top: int = TOP) -> DataFrame:
    """``key, rank, doc_id, score``: the ``top`` documents of ``docs`` for each query, best first.

    A query's words count once each; rare words weigh more, repeats in a document count less and less, and
    long documents need more of them. Documents without a shared word of any weight are not listed. Equal
    scores are ordered by ``doc_id``, a missing id last. Rows of ``queries`` with the same key are one query;
    a NULL text has no words. ``queries`` is read in blocks, with one pass over ``docs`` for each.
    """
    spark = docs.sparkSession
    key_type = queries.schema[key].dataType.simpleString()
    found = [spark.createDataFrame([], f"`{key}` {key_type}, rank int, doc_id long, score long")]
    for keys, texts in _blocks(queries, key):
        best = _search_block(docs, texts, top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(keys)), f"query int, `{key}` {key_type}")
        doc_id = F.when(F.col("doc_id") != _LAST, F.col("doc_id")).alias("doc_id")
        found.append(stored(ranked.join(names, "query").select(key, "rank", doc_id, "score"), "ranked-documents"))
    result = found[0]
    for block in found[1:]:
        result = result.unionByName(block)
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every item of the benchmark."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
