"""Documents as files of token ids, in the order of their ids.

A file is Parquet; each row is a segment of whole documents with their ids and lengths and the
compressed token ids (see ``range_coder``). Spark writes and commits the files, so they can lie in
any store it reaches, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.range_coder import decode_ids, encode_ids
from crashlens.llm.storage import documents
from crashlens.llm.words import Words, portions, split_words
from crashlens.sources.workspace import fresh_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEGMENT_BYTES = 12 << 20
#: Words whose ids a task remembers, in about 100 MB.
WORDS_KEPT = 2_000_000

_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_SIGN = np.isin(np.arange(256), range(33, 127)) & ~_LETTER & ~_DIGIT
_QUOTE = np.arange(256) == ord("'")
# A word ends between two bytes that share a bit: anything and a digit, a digit and a letter or sign,
# a letter and a sign, a sign other than a quote and a letter.
_BEFORE = (1 | _DIGIT * 2 | _LETTER * 4 | (_SIGN & ~_QUOTE) * 8).astype(np.uint8)
_AFTER = (_DIGIT * 1 | (_LETTER | _SIGN) * 2 | _SIGN * 4 | _LETTER * 8).astype(np.uint8)
#: No UTF-8 text has these bytes there; they stand for control strings.
_CONTROL_FIRST, _CONTROL_REST = 0x80, 0xFF

_SEGMENT = "file int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """A tokenizer that encodes each different word once and remembers it.

    The tokenizer ignores case and never joins text across white space, nor letters, digits and
    signs to each other, apart from endings such as ``'s``. So the ids of a text are those of such
    short words in a row. Control strings have one id of their own, wherever they stand, if they
    are written exactly so. When more than ``WORDS_KEPT`` words are remembered, they are learned
    anew; this bounds the memory and changes no result.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Control strings are found before case is given up, so the tokenizer must not look for them again.
        self.tokenizer.encode_special_tokens = True
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.control = sorted(special, key=len, reverse=True)
        self.control_ids = [special[c] for c in self.control]
        self.control_pattern = re.compile(b"|".join(re.escape(c.encode()) for c in self.control) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # in order
        self.begin, self.sizes, self.flat = np.zeros((3, 0), dtype=np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        control = {i: [self.control_ids[w[0] - _CONTROL_FIRST]] for i, w in enumerate(words) if w[-1] == _CONTROL_REST}
        plain = ["" if i in control else w.decode() for i, w in enumerate(words)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)]
        for i, ids in control.items():
            encoded[i] = ids
        sizes = np.array([len(e) for e in encoded], dtype=np.int64)
        begin = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.int64, sizes.sum())])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        found = [(m.start(), m.end(), self.control.index(m[0].decode())) for m in self.control_pattern.finditer(data)]
        data = _LOWER[data]
        edges = []
        for start, end, which in found:
            # Two texts that stand back to back have no control string across their border.
            if np.searchsorted(offsets, start, side="right") == np.searchsorted(offsets, end - 1, side="right"):
                data[start:end] = _CONTROL_REST
                data[start] = _CONTROL_FIRST + which
                edges += [start, end]
        cut = _BEFORE[data[:-1]] & _AFTER[data[1:]]
        return split_words(data, offsets, cuts=np.append(np.flatnonzero(cut) + 1, np.array(edges, dtype=np.int64)))

    def token_ids(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts that stand back to back, each followed by ``end_id``, and their numbers."""
        words = self._words(data, offsets)
        same, different = pd.factorize(words.hashes())
        sample = np.empty(len(different), dtype=np.int64)
        sample[same] = np.arange(len(same))
        if len(self.hashes) > WORDS_KEPT:
            self._forget()
        place = np.searchsorted(self.hashes, different)
        known = np.append(self.hashes, np.uint64(0))[place] == different
        new = np.flatnonzero(~known | (place == len(self.hashes)))
        text, at = words.data.tobytes(), sample[new]
        self._learn(different[new], [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())])
        place = np.searchsorted(self.hashes, different)
        # The end of a text is one more word, with one id.
        begin, sizes = np.append(self.begin[place], len(self.flat)), np.append(self.sizes[place], 1)
        order = np.insert(same, words.first[1:], len(different))
        size = sizes[order]
        ends = np.cumsum(size)
        flat = np.append(self.flat, end_id)
        ids = flat[np.repeat(begin[order] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.diff(ends[words.first[1:] + np.arange(len(offsets) - 1)], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, whose words the tasks that follow each other there share."""
    return WordEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encodes every whole text and writes the ids to ``path``, in ascending order of ``doc_id``.

    NULL text counts as empty; an empty text has only the end id. Rows without an id come last;
    rows with the same id are ordered by their text. A control string in
    a text gets its own id, as the tokenizer gives it.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.col("text").asc_nulls_first()]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(tokenizer_file)
        segment, file = 0, TaskContext.get().partitionId()
        for batch in batches:
            for start, end, data, offsets in portions(batch.column(1), SEGMENT_BYTES):
                ids, lengths = encoder.token_ids(data, offsets, end_id)
                row = {
                    "file": file, "segment": segment, "n_tokens": len(ids), "doc_ids": batch.column(0)[start:end].to_pylist(),
                    "lengths": lengths, "data": encode_ids(ids),
                }
                types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))
                segment += 1

    texts = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(order[0]).sortWithinPartitions(*order)
    texts.mapInArrow(encode, _SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` per document, from the files in ``path``.

    ``start`` counts the ids of all documents before it. Without ``keep_ids`` the ids themselves
    are left out.
    """
    schema = "file int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" if keep_ids else ""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, segment, docs, lengths, data = (batch.column(c)[row].as_py() for c in range(5))
                ids = decode_ids(data).astype("<u4")
                ends = np.cumsum(np.array(lengths, dtype=np.int64))
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [
                    pa.array(np.full(len(docs), file, dtype=np.int32)), pa.array(np.full(len(docs), segment, dtype=np.int32)),
                    pa.array(docs, pa.int64()), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()),
                ]
                names = ["file", "segment", "doc_id", "within", "n_tokens", "ids_crc32"]
                if keep_ids:
                    bounds = pa.array(np.append(0, ends), pa.int32())
                    columns.append(pa.ListArray.from_arrays(bounds, pa.array(ids.view(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    segments = spark.read.schema(_SEGMENT).parquet(path)
    # One row per segment, that is per 12 MB of text.
    before = Window.orderBy("file", "segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select("file", "segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    decoded = segments.select("file", "segment", "doc_ids", "lengths", "data").mapInArrow(decode, schema)
    placed = decoded.join(offsets, ["file", "segment"])
    kept = ["n_tokens", "ids_crc32", *(["ids"] if keep_ids else [])]
    return placed.select("doc_id", (F.col("offset") + F.col("within")).alias("start"), *kept)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from token files."""
    path = fresh_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_path())
    return read_token_files(spark, path, keep_ids=False)
