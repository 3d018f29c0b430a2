"""Probability of texts under a hashed maximum-entropy model of their words.

The words before a word give features: the last one, the last two together, and the second and third last
on their own, which skip what stands between. Each feature has a row of weights in a table of fixed size, found by its hash. The
sum of the rows gives the chances of 64 classes of words; within a class, a word is as likely as it is frequent.
So no step runs over the vocabulary, which grows with the corpus and is never held in one place.

Every word of every training text is counted, and each text takes part in one of a few rounds of
training. In a round, tasks sum how often each feature saw each class, and how often the weights expected
it; the difference moves the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.storage import documents, stored
from crashlens.llm.words import mixed, portions, split_words

#: Rows of weights. Features share them by hash.
BUCKETS = 1 << 15
#: The end of a text and the most frequent words are classes of their own; other words go by their endings.
OWN_CLASSES = 16
ENDING_CLASSES = 48
ROUNDS = 3
#: Words that make up more than this share of all words are sent to every task: at most as many as the divisor.
FREQUENT_SHARE = 1 << 20

_CLASSES = OWN_CLASSES + ENDING_CLASSES
_STEP = 0.3
_DOUBT = 50.0  # a row that has seen fewer words than this stays close to the average
_SLICE = 1 << 14
_BLOCK_ROWS = 1 << 10
_U64 = np.uint64
_END = _U64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Tokens:
    """The words of some texts, an end after each: hashes, ending classes and the text each is in."""

    hashes: np.ndarray
    endings: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Tokens:
        words = split_words(_LOWER[data], offsets)
        counts = words.counts()
        first = words.first + np.arange(len(words.first))
        text = np.repeat(np.arange(len(counts)), counts + 1)
        at = np.arange(len(words.starts)) + np.repeat(np.arange(len(counts)), counts)
        hashes, endings = np.full(len(text), _END), np.zeros(len(text), dtype=np.int8)
        hashes[at] = words.hashes()
        last = words.data[words.ends - 1].astype(np.uint64) + _U64(1)
        longer = words.ends - words.starts > 1
        last[longer] = last[longer] * _U64(257) + words.data[words.ends[longer] - 2]
        endings[at] = OWN_CLASSES + (mixed(last) % _U64(ENDING_CLASSES)).astype(np.int8)
        return cls(hashes, endings, text, first)

    def features(self) -> list[np.ndarray]:
        """A row of weights for each feature of each word."""
        place = np.arange(len(self.text)) - self.first[self.text]

        def back(steps: int) -> np.ndarray:
            earlier = np.zeros_like(self.hashes)
            earlier[steps:] = self.hashes[:-steps] if len(self.hashes) > steps else 0
            earlier[place < steps] = steps
            return earlier

        one, two, three = back(1), back(2), back(3)
        kinds = (one, two, three, one * _U64(0x9E3779B97F4A7C15) + two)
        return [(mixed(kind + _U64(7919 * i)) & _U64(BUCKETS - 1)).astype(np.int32) for i, kind in enumerate(kinds)]


@dataclass
class Frequent:
    """Finds the places of some hashes; each stands in the first of a few tables that has room for it."""

    hashes: np.ndarray
    tables: list[np.ndarray]

    @classmethod
    def of(cls, hashes: np.ndarray) -> Frequent:
        tables, left = [], np.arange(len(hashes))
        size = 1 << max(4, int(2 * len(hashes)).bit_length())
        while len(left):
            table = np.full(size, -1, dtype=np.int32)
            slot = cls._slots(hashes[left], len(tables), size)
            table[slot] = left
            left = left[table[slot] != left]
            tables.append(table)
        return cls(hashes, tables)

    @staticmethod
    def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(hashes + _U64(level)) & _U64(size - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        found, left = np.full(len(hashes), -1), np.arange(len(hashes))
        for level, table in enumerate(self.tables):
            place = table[self._slots(hashes[left], level, len(table))]
            right = (place >= 0) & (self.hashes[place] == hashes[left])
            found[left[right]] = place[right]
            left = left[~right & (place >= 0)]
        return found


@dataclass
class Classes:
    """Classes of words and their sizes in the training texts."""

    own: np.ndarray
    sizes: np.ndarray

    def of(self, tokens: Tokens) -> np.ndarray:
        order = np.argsort(self.own)
        place = np.minimum(np.searchsorted(self.own, tokens.hashes, sorter=order), len(self.own) - 1)
        return np.where(self.own[order[place]] == tokens.hashes, order[place], tokens.endings)


def _chances(bias: np.ndarray, weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """The probability of each class after each combination of features."""
    scores = weights[features[0]]
    for feature in features[1:]:
        scores += weights[feature]
    scores += bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def count_words(texts: DataFrame) -> DataFrame:
    """``word, ending, count``: how often each different word is in ``texts``, by its hash."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def combined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            hashes, endings, counts = (np.concatenate(part) for part in zip(*held))
            different, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
            return different, endings[sample], np.bincount(back, counts, len(different)).astype(np.int64)

        def rows() -> pa.RecordBatch:
            hashes, endings, counts = combined()
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(endings), pa.array(counts)], names=["word", "ending", "count"]
            )

        for batch in batches:
            for _, _, data, offsets in portions(batch.column(0)):
                tokens = Tokens.of(data, offsets)
                different, sample, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
                held.append((different, tokens.endings[sample], counts))
                if sum(len(part[0]) for part in held) > 1 << 21:
                    held[:] = [combined()]
                    if len(held[0][0]) > 1 << 20:
                        yield rows()
                        held.clear()
        if held:
            yield rows()

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "word long, ending byte, count long")
    return counted.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("count").alias("count"))


def _observe(docs: DataFrame, classes: Classes, bias: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each feature saw each class in ``docs``, and how often the weights expected it."""
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast((classes, bias, weights))  # of fixed size
    shape = (BUCKETS, _CLASSES)

    def observe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, bias, weights = model.value
        seen, expected = np.zeros(BUCKETS * _CLASSES, dtype=np.float32), np.zeros(shape, dtype=np.float32)
        for batch in batches:
            for _, _, data, offsets in portions(batch.column(0)):
                tokens = Tokens.of(data, offsets)
                own, features = classes.of(tokens), tokens.features()
                for feature in features:
                    cells, counts = np.unique(feature * np.int32(_CLASSES) + own.astype(np.int32), return_counts=True)
                    seen[cells] += counts
                for start in range(0, len(own), _SLICE):
                    part = [feature[start : start + _SLICE] for feature in features]
                    chances = _chances(bias, weights, part)
                    for feature in part:
                        order = np.argsort(feature.astype(np.uint16), kind="stable")
                        rows = feature[order]
                        begin = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                        expected[rows[begin]] += np.add.reduceat(chances[order], begin, axis=0)
        yield from _blocks(dict(enumerate(np.stack([seen.reshape(shape), expected], axis=1).reshape(-1, _BLOCK_ROWS, 2, _CLASSES))))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(numbers.as_buffer(), dtype=np.float32)
        yield from _blocks(sums)

    # Each task returns a table of fixed size, so a task takes several of the input's parts.
    parts = docs.rdd.getNumPartitions()
    tasks = docs.select("text").coalesce(max(1, min(parts, max(spark.sparkContext.defaultParallelism, parts // 8))))
    blocks = tasks.mapInArrow(observe, "block int, numbers binary").repartition("block").mapInArrow(add, "block int, numbers binary")
    both = np.zeros((BUCKETS // _BLOCK_ROWS, _BLOCK_ROWS * 2 * _CLASSES), dtype=np.float32)
    for row in blocks.toLocalIterator():
        both[row["block"]] = np.frombuffer(row["numbers"], dtype=np.float32)
    both = both.reshape(BUCKETS, 2, _CLASSES)
    return both[:, 0], both[:, 1]


def _blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, numbers in blocks.items():
        columns = [pa.array([block], pa.int32()), pa.array([numbers.astype(np.float32).tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "numbers"])


@dataclass
class WordModel:
    """A fitted model. ``counts`` is a stored table with a row for each different word."""

    counts: DataFrame
    words: int
    different: int
    classes: Classes
    bias: np.ndarray
    weights: np.ndarray

    @property
    def unknown(self) -> float:
        """The probability kept for a word that no training text has, the same after any words."""
        return 1 / (self.words + self.different + 1)

    @classmethod
    def fit(cls, texts: DataFrame, rounds: int = ROUNDS) -> WordModel:
        """Learns from every row of ``texts``; a NULL text is an empty one."""
        counts = stored(count_words(texts), "word-counts")
        words, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
        top = counts.where(F.col("word") != int(_END)).orderBy(F.desc("count"), "word").limit(OWN_CLASSES - 1).collect()
        own = np.array([int(_END), *[row["word"] for row in top]], dtype=np.int64).view(np.uint64)
        sizes = np.zeros(_CLASSES)
        for row in counts.groupBy("ending").agg(F.sum("count").alias("count")).collect():
            sizes[row["ending"]] = row["count"]
        for place, row in enumerate(top, 1):
            sizes[place] = row["count"]
            sizes[row["ending"]] -= row["count"]
        classes = Classes(own, sizes)
        bias = np.log((sizes + 1) / (sizes.sum() + _CLASSES)).astype(np.float32)
        weights = np.zeros((BUCKETS, _CLASSES), dtype=np.float32)
        share = F.pmod(F.xxhash64(*texts.columns), F.lit(rounds))
        for number in range(rounds):
            seen, expected = _observe(texts.where(share == number), classes, bias, weights)
            doubt = _DOUBT * np.exp(bias)
            weights += _STEP * np.log((seen + doubt) / (expected + doubt))
        return cls(counts, words, different, classes, bias, weights)

    def score(self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """The columns ``keep`` with ``n_tokens, n_known, train_tokens, base_score, score``, one row for each of ``docs``.

        ``n_tokens`` counts words and the end of the text, ``n_known`` those that the training texts have.
        ``base_score`` is the text's log10 probability if words come by their frequency alone, each counted once
        more than it was seen; ``score`` is the model's. A NULL text is empty.
        """
        spark = docs.sparkSession
        often = self.counts.where(F.col("count") * FREQUENT_SHARE >= self.words)
        table = often.select("word", "count").toArrow()
        frequent = Frequent.of(table["word"].to_numpy().view(np.uint64))
        numbers = table["count"].to_numpy()
        # At most FREQUENT_SHARE words, and weights of fixed size.
        model = spark.sparkContext.broadcast((frequent, numbers, self.classes, self.bias, self.weights))

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            frequent, numbers, classes, bias, weights = model.value
            class_logs = np.log10(np.maximum(classes.sizes, 1))
            for batch in batches:
                for start, end, data, offsets in portions(batch.column(batch.num_columns - 1)):
                    tokens, texts = Tokens.of(data, offsets), end - start
                    own, features = classes.of(tokens), tokens.features()
                    context = np.empty(len(own))
                    for at in range(0, len(own), _SLICE):
                        part = slice(at, at + _SLICE)
                        chances = _chances(bias, weights, [feature[part] for feature in features])
                        context[part] = np.log10(chances[np.arange(len(chances)), own[part]])
                    context -= class_logs[own]
                    place = frequent.find(tokens.hashes)
                    known = place >= 0
                    count, text = numbers[place[known]], tokens.text[known]
                    sums = [
                        np.bincount(text, minlength=texts),
                        np.bincount(text, np.log10(count + 1.0), texts).astype(np.float64),
                        np.bincount(text, np.log10(count) + context[known], texts).astype(np.float64),
                    ]
                    # Other words meet their counts in a join.
                    rare = np.flatnonzero(~known)
                    lists = tokens.hashes[rare].view(np.int64), context[rare].astype(np.float32)
                    begin = pa.array(np.searchsorted(tokens.text[rare], np.arange(texts + 1)), pa.int32())
                    columns = [column.slice(start, texts) for column in batch.columns[:-1]]
                    columns += [pa.array(np.diff(tokens.first)), *map(pa.array, sums)]
                    columns += [pa.ListArray.from_arrays(begin, pa.array(values)) for values in lists]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

        kept = docs.select(*[F.col(c).alias(f"kept_{c}") for c in keep], F.col("text").cast("string"))
        rows = kept.select(F.monotonically_increasing_id().alias("row"), "*")
        fields = "tokens long, known long, base double, model double, words array<long>, contexts array<float>"
        schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]], fields])
        names = [*rows.columns[:-1], "tokens", "known", "base", "model", "words", "contexts"]
        scored = stored(rows.mapInArrow(score, schema), "scored-texts")

        rare = self.counts.where(F.col("count") * FREQUENT_SHARE < self.words).select("word", "count")
        met = scored.select("row", F.explode(F.arrays_zip("words", "contexts")).alias("w")).select("row", "w.words", "w.contexts")
        met = met.join(rare, met["words"] == rare["word"]).groupBy("row").agg(
            F.count(F.lit(1)).alias("more_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more_base"),
            F.sum(F.log10("count") + F.col("contexts")).alias("more_model"),
        )
        whole = scored.drop("words", "contexts").join(met, "row", "left").fillna(0, ["more_known", "more_base", "more_model"])
        known, unknown = F.col("known") + F.col("more_known"), float(np.log10(self.unknown))
        seen = float(np.log10(1 - self.unknown)) if self.words else 0.0
        return whole.select(
            *[F.col(f"kept_{c}").alias(c) for c in keep],
            F.col("tokens").alias("n_tokens"),
            known.alias("n_known"),
            F.lit(self.words).cast("long").alias("train_tokens"),
            (F.col("base") + F.col("more_base") + F.col("tokens") * unknown).alias("base_score"),
            (F.col("model") + F.col("more_model") + known * seen + (F.col("tokens") - known) * unknown).alias("score"),
        )


def held_out(doc_id: Column) -> Column:
    """Documents that the model doesn't learn from: a seventh of all, by the checksum of their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, under a model learned from six sevenths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = WordModel.fit(docs.where(~held_out(F.col("doc_id"))))
    scores = model.score(docs)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
