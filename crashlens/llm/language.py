"""Language of a text from the word pieces it can be made of.

Each language has a probability for every piece of a fixed public vocabulary. A word can be cut
into pieces in many ways; its probability in a language is the sum over all of them, which a
forward pass computes without listing them. A text scores the product over its words.

The probabilities are fitted by expectation maximisation to the words of a bounded sample of
labelled documents. Every document is scored, with its whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.storage import documents
from crashlens.llm.words import Words, portions, range_hashes, split_words, utf8

VOCABULARY_FILE = "piece_bpe_32k.model"
SAMPLE_DOCUMENTS = 150
MOST_LANGUAGES = 10_000
UNDETERMINED = "und"

#: Longer stretches that no cut divides are added up one byte at a time.
_RUN_BYTES = 200
_WORD_START = 1  # a byte that no text has inside a word; it marks pieces that open one
_UNKNOWN = 1e-9
_SLICE_PLACES = 1 << 14
_FILTER_BITS = 20

_NO_LETTER = np.ones(256, dtype=bool)
_NO_LETTER[128:] = False
_NO_LETTER[ord("a") : ord("z") + 1] = False


def vocabulary(path: str) -> list[bytes]:
    """The lower-case letter pieces of a SentencePiece model, in UTF-8."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        letters = piece.removeprefix("▁").lower()
        if letters.isalpha() and not model.is_byte(i) and not model.is_control(i):
            pieces.add(bytes([_WORD_START]) * (piece[0] == "▁") + letters.encode())
    return sorted(pieces)


@dataclass
class PieceTable:
    """Finds pieces by the hash of their bytes."""

    hashes: np.ndarray
    ids: np.ndarray
    likely: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, pieces: list[bytes]) -> PieceTable:
        ends = np.cumsum([len(p) for p in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        hashes = range_hashes(np.frombuffer(b"".join(pieces), dtype=np.uint8), starts, ends)
        order = np.argsort(hashes)
        likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
        likely[hashes & np.uint64(len(likely) - 1)] = True
        return cls(hashes[order], order, likely, sorted({len(p) for p in pieces}))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the hashes that are pieces, and those pieces."""
        maybe = np.flatnonzero(self.likely[hashes & np.uint64(len(self.likely) - 1)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        right = self.hashes[place] == hashes[maybe]
        return maybe[right], self.ids[place[right]]


class Lattice:
    """All ways to cut some words into pieces: steps from one place in a word to a later one.

    A place that no piece reaches across divides its word into runs, whose sums multiply. Steps are kept in
    groups with the same end and length, in order of their ends. Within a group no two steps share a
    place, so a group is one array operation.
    """

    def __init__(self, words: Words, table: PieceTable):
        sizes = words.ends - words.starts + 1
        self.word_first = np.concatenate([[0], np.cumsum(sizes)])
        word = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(word)) - self.word_first[word]
        text = np.full(len(word), _WORD_START, dtype=np.uint8)
        text[at > 0] = words.data[(words.starts[word] + at - 1)[at > 0]]
        room = sizes[word] - at
        steps = [(np.arange(len(word)), np.full(len(word), -1), 1)]
        crossed = np.zeros(len(word) + 2, dtype=np.int64)
        for size in table.sizes:
            begin = np.flatnonzero(room >= size)
            if not len(begin):
                break
            hit, piece = table.find(range_hashes(text, begin, begin + size))
            steps.append((begin[hit], piece, size))
            crossed[begin[hit] + 1] += 1
            crossed[begin[hit] + size] -= 1
        first = np.flatnonzero((np.cumsum(crossed)[: len(word)] == 0) | (at == 0))
        length = np.diff(np.append(first, len(word)))
        run = np.repeat(np.arange(len(first)), length)
        at = np.arange(len(word)) - first[run]
        self.run_word = word[first]
        # A place is numbered within its run, plus one for each run before it (its end).
        place = run + np.arange(len(word))
        self.places = len(word) + len(first)
        self.start_places = first + np.arange(len(first))
        self.end_places = self.start_places + length
        self.long = np.flatnonzero(length > _RUN_BYTES)
        short = length[run] <= _RUN_BYTES
        self.groups, self.long_steps = [], []
        ordered = []
        for begin, piece, size in steps:
            if len(self.long):
                late = ~short[begin]
                self.long_steps.append((place[begin[late]], piece[late], size))
                begin, piece = begin[~late], piece[~late]
            order = np.argsort(at[begin], kind="stable")
            ordered.append((begin[order], piece[order], size, at[begin[order]] + size))
        for end in range(1, int(length[length <= _RUN_BYTES].max(initial=0)) + 1):
            for begin, piece, size, ends in ordered:
                low, high = np.searchsorted(ends, [end, end + 1])
                if low < high:
                    self.groups.append((place[begin[low:high]], piece[low:high], size))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For each place, the summed probability of all ways to reach it, per language; not in long runs."""
        reached = np.zeros((self.places, chances.shape[1]))
        reached[self.start_places] = 1
        for begin, piece, size in self.groups:
            reached[begin + size] += reached[begin] * chances[piece]
        return reached

    def _long_run(self, start: int, end: int, chances: np.ndarray) -> np.ndarray:
        """Log probability of one long run, place by place; sums are scaled so that they don't vanish."""
        widest = max(size for _, _, size in self.long_steps)
        recent, scale = np.zeros((widest, chances.shape[1])), np.zeros(chances.shape[1])
        recent[-1] = 1
        for low in range(start, end, _SLICE_PLACES):
            high = min(low + _SLICE_PLACES, end)
            step = np.zeros((high - low, widest, chances.shape[1]))
            for begin, piece, size in self.long_steps:
                # Steps are in the order of their beginnings, and so of their ends.
                part = slice(*np.searchsorted(begin + size, [low + 1, high + 1]))
                inside = begin[part] >= start
                step[begin[part][inside] + size - low - 1, widest - size] = chances[piece[part][inside]]
            for ways in step:
                total = (recent * ways).sum(axis=0)
                recent[:-1] = recent[1:]
                recent[-1] = total
                if total.min() < 1e-100:
                    most = np.maximum(recent.max(axis=0), 1e-300)
                    recent /= most
                    scale += np.log(most)
        return np.log(np.maximum(recent[-1], 1e-300)) + scale

    def word_logs(self, chances: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language."""
        runs = np.log(np.maximum(self.forward(chances)[self.end_places], 1e-300))
        for run in self.long:
            runs[run] = self._long_run(self.start_places[run], self.end_places[run], chances)
        if not len(runs):
            return runs
        return np.add.reduceat(runs, np.searchsorted(self.run_word, np.arange(len(self.word_first) - 1)), axis=0)

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used if the words occur ``counts`` times, per language, but for long runs."""
        reached = self.forward(chances)
        onward = np.zeros_like(reached)
        onward[self.end_places] = counts[self.run_word] / np.maximum(reached[self.end_places], 1e-300)
        used = np.zeros_like(chances)
        for begin, piece, size in reversed(self.groups):
            flow = onward[begin + size] * chances[piece]
            onward[begin] += flow
            for language in range(chances.shape[1]):
                used[:, language] += np.bincount(
                    piece % len(chances), (reached[begin] * flow)[:, language], minlength=len(chances)
                )
        return used


@dataclass
class LanguageModel:
    """Piece probabilities: ``chances[piece, language]``; the last row is for unknown bytes."""

    languages: list[str]
    table: PieceTable
    chances: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        return Lattice(words, self.table).word_logs(self.chances)

    def text_scores(self, words: Words) -> np.ndarray:
        """Log probability of each text in each language. A word that repeats is scored once."""
        _, sample, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        scores = self.word_scores(Words(words.data, words.starts[sample], words.ends[sample], words.first))[back]
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(scores, axis=0)])
        return sums[words.first[1:]] - sums[words.first[:-1]]


def fit(counts: dict[str, dict[str, int]], pieces: list[bytes], passes: int = 4) -> LanguageModel:
    """A model from word counts: ``counts[language][word]``; words are lower-case letters."""
    languages = sorted(counts)
    texts = sorted({word for own in counts.values() for word in own})
    words = split_words(*utf8(pa.array(texts, pa.large_string())), _NO_LETTER)
    text = np.repeat(np.arange(len(texts)), words.counts())
    often = np.array([[counts[language].get(word, 0) for language in languages] for word in texts], dtype=float)
    table = PieceTable.of(pieces)
    lattice = Lattice(words, table)
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    for _ in range(passes):
        chances[-1] = _UNKNOWN
        used = lattice.expected(chances, often.reshape(len(texts), len(languages))[text]) + 0.01
        chances = used / used[:-1].sum(axis=0)
    chances[-1] = _UNKNOWN
    return LanguageModel(languages, table, chances)


def learn_languages(
    labelled: DataFrame, vocabulary_path: str, sample_documents: int = SAMPLE_DOCUMENTS
) -> LanguageModel | None:
    """A model of every value of ``lang`` in ``labelled``, or None if there is none.

    About ``sample_documents`` documents of each language are used, chosen by the hash of their
    text; that bounds what reaches the driver, which is a count per distinct word of the sample.
    Of more than ``MOST_LANGUAGES`` labels, the most frequent are learned.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "lang").limit(MOST_LANGUAGES)
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.join(F.broadcast(sizes), "lang").where(chance * F.col("size") < sample_documents)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    rows = sample.select("lang", word.alias("word")).groupBy("lang", "word").count().collect()
    counts: dict[str, dict[str, int]] = {}
    for row in rows:
        counts.setdefault(row["lang"], {})[row["word"]] = row["count"]
    return fit(counts, vocabulary(vocabulary_path)) if counts else None


def predict_languages(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``.

    ``score`` is the probability of the predicted language among those of the model. A text that
    is NULL or has no letter is ``und`` with score 0, as is every text if there is no model. Of
    languages that score the same, the first by name is predicted.
    """
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    # Each text is sent once, also if it is to be kept.
    chosen = docs.select(*keep) if "text" in keep else docs.select(*keep, "text")
    at = chosen.columns.index("text")
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    schema = StructType([*chosen.schema.fields[: len(keep)], *added])
    # The size is that of the vocabulary times the number of languages.
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            text = batch.column(at)
            names = np.full(len(text), UNDETERMINED, dtype=object)
            score = np.zeros(len(text))
            if model is not None:
                lettered = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
                for start, end, data, offsets in portions(pc.utf8_lower(text), 1 << 18):
                    sums = model.text_scores(split_words(data, offsets, _NO_LETTER))
                    best = sums.argmax(axis=1)
                    share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                    known = lettered[start:end]
                    names[start:end][known] = np.array(model.languages, dtype=object)[best[known]]
                    score[start:end][known] = share[known]
            columns = [*batch.columns[: len(keep)], pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return chosen.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """Documents that no model is fitted to: a quarter of all, by the checksum of their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def known_language(docs: DataFrame, model: LanguageModel | None, least: float = 0.5) -> DataFrame:
    """``docs`` without the texts whose language can't be told: no letters, or a score below
    ``least``. All columns are kept."""
    judged = predict_languages(docs, model, tuple(docs.columns))
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them was held out of the fitting."""
    docs = documents(spark, folder)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))), vocabulary_path())
    predicted = predict_languages(docs, model)
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
