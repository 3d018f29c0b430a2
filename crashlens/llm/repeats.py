"""Passages that an earlier document has already, removed byte by byte.

What has to be found are the groups of equal strings of a fixed length among all strings that start
anywhere in the corpus: the groups that a suffix array shows if it is sorted no deeper than that.
The sort goes from the most significant digit down, and a string leaves it as soon as no other
document shares its digits so far.

The first digit is the smallest hash among the short substrings of a string. Neighbouring strings
mostly have it in common, so they travel together as one stretch of text, and stretches whose
first digit no other document has are never sent at all. The next digits are eight bytes each.

The first digit is itself sorted in passes. In each, a task hands on at most ``FAN`` rows, and what
several senders have in common is put together before it goes on. So the rows that are sent grow with
the corpus, not with its square, and a passage that stands everywhere is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.storage import documents, stored
from crashlens.llm.words import portions, range_hashes, rolling_hashes

LENGTH = 50
CHUNK_BYTES = 8 << 20
#: Text whose first digits one group of the sort takes.
GROUP_BYTES = 4 << 20
#: Parts into which one pass of the sort splits what it gets.
FAN = 32

_SEED = 16  # bytes of the substrings that give the first digit
_TAG_BITS = 26
_LAST = np.iinfo(np.int64).max


def _packed(data: np.ndarray) -> bytes:
    return pa.Codec("zstd", compression_level=7).compress(data.tobytes(), asbytes=True)


def _unpacked(data: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), decompressed_size=size, codec="zstd"), dtype=np.uint8)


def _packed_numbers(*rows: np.ndarray) -> bytes:
    """Rows of numbers, byte by byte: the high bytes of small numbers then take no room."""
    table = np.array(rows, dtype="<i8")
    return _packed(np.ascontiguousarray(table.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1)))


def _unpacked_numbers(data: pa.Scalar, rows: int, size: int) -> np.ndarray:
    table = _unpacked(data, 8 * rows * size).reshape(rows, 8, size).transpose(0, 2, 1)
    return np.ascontiguousarray(table).view("<i8").reshape(rows, size)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents put together to chunks that one step handles as a whole."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, end, data, offsets in portions(batch.column(1), CHUNK_BYTES):
            ids = batch.column(0)[start:end]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(offsets)], pa.list_(pa.int64())), pa.array([_packed(data)], pa.binary())],
                names=["chunk", "ids", "sizes", "data"],
            )
            number += 1


class _Chunk:
    def __init__(self, row: pa.Table | pa.RecordBatch, at: int = 0):
        self.number = row["chunk"][at].as_py()
        self.ids = row["ids"][at].as_py()
        sizes = np.array(row["sizes"][at].as_py(), dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.data = _unpacked(row["data"][at], int(self.offsets[-1]))
        # Rows without an id count as the last documents.
        self.order = np.array([_LAST if i is None else i for i in self.ids], dtype=np.int64)

    def stretches(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of strings with the same first digit: the digit, and the bytes they cover."""
        found, at, step = [], 0, 1 << 20
        while at < len(self.offsets) - 1:
            to = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + step, side="right")) - 1)
            low, high = int(self.offsets[at]), int(self.offsets[to])
            # A longer document is taken in pieces, and each string starts in one of them.
            for begin in range(low, high, step) if high - low > step else [low]:
                end = min(begin + step + length - 1, high) if high - low > step else high
                offsets = np.clip(self.offsets[at : to + 1], begin, end) - begin
                digit, first, last = _stretches(self.data[begin:end], offsets, length)
                found.append((digit, first + begin, last + begin))
            at = to
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, reach, wanted = rolling_hashes(data, min(_SEED, length)), 1, length - min(_SEED, length) + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(low)]
    inside = np.flatnonzero(np.arange(len(low)) + length <= ends)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    digit = low[inside]
    fresh = np.ones(len(inside), dtype=bool)
    fresh[1:] = (inside[1:] != inside[:-1] + 1) | (digit[1:] != digit[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(inside)) - 1
    return digit[first], inside[first], inside[last] + length


def _keys(digits: np.ndarray, groups: int) -> np.ndarray:
    """The group of each first digit in the high half, and in the low one enough bits to tell most of
    a group apart; the next digits tell the rest."""
    return (((digits >> np.uint64(32)) % np.uint64(groups)) << np.uint64(32) | (digits & np.uint64((1 << _TAG_BITS) - 1))).astype(np.int64)


def _passes(groups: int) -> tuple[int, list[int]]:
    """The number of groups, rounded up, and how many of them a part has after each pass."""
    passes = 1
    while FAN**passes < groups:
        passes += 1
    last = -(-groups // FAN ** (passes - 1))
    return last * FAN ** (passes - 1), [last * FAN ** (passes - 2 - k) for k in range(passes - 1)] + [1]


def _bundles(senders: int, passes: int, first: int = FAN) -> list[int]:
    """How many tasks per part put together what the senders of each pass but the last have sent."""
    counts = []
    for size in [first, *[FAN] * passes][: passes - 1]:
        senders = -(-senders // size)
        counts.append(senders)
    return counts


def _bundle(count: int) -> Column:
    """The task for a sender: its number, or for chunks the sum of its halves, dealt in turn."""
    return ((F.shiftright("sender", 32) + F.col("sender").bitwiseAND(0xFFFFFFFF)) % count).alias("bundle")


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(part, from, to)`` over sorted parts."""
    edges = np.concatenate([[0], np.flatnonzero(np.diff(parts)) + 1, [len(parts)]])
    return ((int(parts[a]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:]) if a < b)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _covered(order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per member: whether a smaller document is in its group, and whether another one is."""
    low, high = np.full(group.max() + 1, _LAST), np.full(group.max() + 1, -_LAST)
    np.minimum.at(low, group, order)
    np.maximum.at(high, group, order)
    return order > low[group], low[group] != high[group]


def _same_strings(data: np.ndarray, at: np.ndarray, group: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the strings ``data[at:at + length]`` that a smaller document has too."""
    eight = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        eight = (eight[:-step] << np.uint64(8 * step)) | eight[step:]
    left = np.arange(len(at))
    digits = [*range(0, length - 8, 8), length - 8] if length >= 8 else []
    for digit in digits:
        if not len(left):
            return left
        value = eight[at[left] + digit]
        sort = np.lexsort((value, group))
        fresh = np.zeros(len(sort), dtype=np.int64)
        fresh[1:] = (value[sort][1:] != value[sort][:-1]) | (group[sort][1:] != group[sort][:-1])
        group = np.empty(len(sort), dtype=np.int64)
        group[sort] = np.cumsum(fresh)
        shared = _covered(order[left], group)[1]
        left, group = left[shared], group[shared]
    return left[_covered(order[left], group)[0]] if len(left) else left


def _equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether ``data[a:a + size]`` and ``data[b:b + size]`` are the same, in portions of about a megabyte."""
    same, ends, at = np.zeros(len(size), dtype=bool), np.cumsum(size), 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] - size[at] + (1 << 20), side="right")))
        n = size[at:to]
        begin = np.cumsum(n) - n
        step = np.arange(n.sum()) - np.repeat(begin, n)
        differ = data[np.repeat(a[at:to], n) + step] != data[np.repeat(b[at:to], n) + step]
        same[at:to] = ~np.logical_or.reduceat(differ, begin)
        at = to
    return same


def _copies(data: np.ndarray, at: np.ndarray, size: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which stretches a smaller document has as a whole: found by hash, then compared byte by byte."""
    if not len(at):
        return np.zeros(0, dtype=bool)
    _, same = np.unique(range_hashes(data, at, at + size), return_inverse=True)
    known = _covered(order, same)[0]
    sort = np.lexsort((order, same))
    smallest = sort[np.flatnonzero(np.diff(same[sort], prepend=-1))]
    copy = np.flatnonzero(known)
    copy = copy[size[copy] == size[smallest[same[copy]]]]
    known[:] = False
    known[copy] = _equal(data, at[copy], at[smallest[same[copy]]], size[copy])
    return known


_DIGITS = pa.schema([("part", pa.int64()), ("sender", pa.int64()), ("found", pa.int64()), ("digits", pa.binary())])
_SENT = pa.schema([
    ("part", pa.int64()), ("sender", pa.int64()), ("found", pa.int64()), ("bytes", pa.int64()),
    ("numbers", pa.binary()), ("data", pa.binary()),
])
_SPANS = pa.schema([("part", pa.int64()), ("sender", pa.int64()), ("found", pa.int64()), ("numbers", pa.binary())])


def _digit_rows(keys: np.ndarray, weight: int, sender: int) -> list[tuple]:
    """Sorted keys, one row for each part of the next pass."""
    parts = (keys >> 32) // weight
    return [(part, sender, b - a, _packed_numbers(np.diff(keys[a:b], prepend=0))) for part, a, b in _by_part(parts)]


def _digits_in(table: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(_unpacked_numbers(d, 1, n)[0]) for d, n in zip(table["digits"], table["found"].to_pylist())]


def _repeated(values: list[np.ndarray]) -> np.ndarray:
    """Keys that several senders have; each has a key once."""
    every = np.sort(np.concatenate(values))
    return np.unique(every[1:][every[1:] == every[:-1]])


def _answers(table: pa.Table, values: list[np.ndarray], shared: np.ndarray) -> pa.Table:
    """To each sender those of its keys that are shared."""
    kept = [v[np.isin(v, shared, assume_unique=True)] for v in values]
    rows = [
        (part, sender, len(k), _packed_numbers(np.diff(k, prepend=0)))
        for part, sender, k in zip(table["part"].to_pylist(), table["sender"].to_pylist(), kept)
        if len(k)
    ]
    return _table(rows, _DIGITS)


def _shared_digits(digits: DataFrame, weights: list[int], bundles: list[int]) -> DataFrame:
    """Those keys of every sender that another one has too.

    Before the last pass, tasks put the keys of some senders together, ask with them as one sender,
    and tell each of their own senders what it needs to know.
    """
    types = "part long, sender long, found long, digits binary"
    if len(weights) == 1:

        def compare(table: pa.Table) -> pa.Table:
            values = _digits_in(table)
            return _answers(table, values, _repeated(values))

        return digits.groupBy("part").applyInArrow(compare, types)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return _table(_digit_rows(np.unique(np.concatenate(_digits_in(table))), weights[1], key[1].as_py()), _DIGITS)

    def tell(left: pa.Table, right: pa.Table) -> pa.Table:
        values = _digits_in(left)
        return _answers(left, values, np.unique(np.concatenate([_repeated(values), *_digits_in(right)])))

    digits = stored(digits, "digits")
    asked = digits.groupBy("part", _bundle(bundles[0])).applyInArrow(ask, types)
    answers = _shared_digits(asked, weights[1:], bundles[1:])
    upper = F.expr(f"part div {weights[0] // weights[1]}").alias("upper")
    return digits.groupBy("part", _bundle(bundles[0])).cogroup(answers.groupBy(upper, "sender")).applyInArrow(tell, types)


def _packed_rows(*columns: np.ndarray) -> bytes:
    """The last two columns as they are, the others as steps."""
    return _packed_numbers(*[np.diff(c, prepend=0) for c in columns[:-2]], *columns[-2:])


def _unpacked_rows(data: Iterable[pa.Scalar], found: list[int], columns: int) -> np.ndarray:
    parts = [np.zeros((columns, 0), dtype=np.int64)]
    for packed, n in zip(data, found):
        numbers = _unpacked_numbers(packed, columns, n)
        parts.append(np.concatenate([np.cumsum(numbers[:-2], axis=1), numbers[-2:]]))
    return np.concatenate(parts, axis=1)


def _stretch_rows(stretches: np.ndarray, data: np.ndarray, at: np.ndarray, weight: int, sender: int) -> list[tuple]:
    """Stretches and their text, one row for each part of the next pass."""
    # Within a part they stay in the order of the text, in which they take less room.
    parts = (stretches[0] >> 32) // weight
    sort = np.argsort(parts, kind="stable")
    stretches, at, rows = stretches[:, sort], at[sort], []
    for part, a, b in _by_part(parts[sort]):
        size = stretches[4, a:b]
        text = data[np.repeat(at[a:b] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        rows.append((part, sender, b - a, len(text), _packed_rows(*stretches[:, a:b]), _packed(text)))
    return rows


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches ``(key, order, chunk, start, size)``, their text back to back, and spans ``(chunk, start, size)``."""
    text = table.filter(pc.greater_equal(table["bytes"], 0))
    spans = table.filter(pc.less(table["bytes"], 0))
    data = [_unpacked(d, n) for d, n in zip(text["data"], text["bytes"].to_pylist())]
    return (
        _unpacked_rows(text["numbers"], text["found"].to_pylist(), 5),
        np.concatenate([np.zeros(0, dtype=np.uint8), *data]),
        _unpacked_rows(spans["numbers"], spans["found"].to_pylist(), 3),
    )


def _span_rows(spans: np.ndarray, part: int, sender: int) -> list[tuple]:
    """Spans that are known already go along to the end of the sort."""
    return [(part, sender, spans.shape[1], -1, _packed_rows(*spans), b"")] if spans.shape[1] else []


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` per row of ``docs``.

    Every byte is removed that is covered by a string of ``length`` bytes (8 at least) which also
    starts in a document with a smaller id. Strings are those of the input, not of what is left,
    and don't cross documents. ``kept`` holds the bytes that stay; a cut can fall inside a
    character. NULL text counts as empty. Rows without an id count as last, and rows with the same
    id as one document: they don't remove each other's text. Only ``doc_id`` and ``text`` are read.
    """
    if length < 8:
        raise ValueError("strings must have 8 bytes at least")
    texts = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    chunks = stored(texts.mapInArrow(_chunks, "chunk long, ids array<long>, sizes array<long>, data binary"), "chunks")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    total, count = chunks.agg(F.coalesce(F.sum(size), F.lit(0)), F.count(F.lit(1))).first()
    groups, weights = _passes(total // GROUP_BYTES + 1)
    bundles = _bundles(count, len(weights), max(2, FAN * GROUP_BYTES // CHUNK_BYTES))
    slots, slot_weights = _passes(max(count, 1))

    def first_digits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                chunk = _Chunk(batch, at)
                keys = np.unique(_keys(chunk.stretches(length)[0], groups))
                yield from _table(_digit_rows(keys, weights[0], chunk.number), _DIGITS).to_batches()

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        """Stretches of a chunk that may occur elsewhere, one row for each part of the first pass."""
        chunk = _Chunk(left)
        digit, start, end = chunk.stretches(length)
        keys = _keys(digit, groups)
        ordered = np.sort(keys)
        wanted = np.flatnonzero(np.isin(keys, np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], *_digits_in(right)])))
        keys, start, size = keys[wanted], start[wanted], end[wanted] - start[wanted]
        order = chunk.order[np.searchsorted(chunk.offsets, start, side="right") - 1]
        stretches = np.array([keys, order, np.full(len(keys), chunk.number), start, size], dtype=np.int64)
        # Of equal stretches only those of the first document have to be sent.
        known = _copies(chunk.data, start, size, order)
        rows = _span_rows(stretches[2:, known], chunk.number % (groups // weights[0]), chunk.number)
        return _table(rows + _stretch_rows(stretches[:, ~known], chunk.data, start[~known], weights[0], chunk.number), _SENT)

    def hand_on(above: int, weight: int) -> Callable[[tuple, pa.Table], pa.Table]:
        def merge(key: tuple, table: pa.Table) -> pa.Table:
            """What several senders have for a part, without copies, for the parts of the next pass."""
            part, sender = (k.as_py() for k in key)
            stretches, text, spans = _received(table)
            at = np.cumsum(stretches[4]) - stretches[4]
            known = _copies(text, at, stretches[4], stretches[1])
            spans = np.concatenate([spans, stretches[2:, known]], axis=1)
            rows = _span_rows(spans, part * (above // weight) + sender % (above // weight), sender)
            return _table(rows + _stretch_rows(stretches[:, ~known], text, at[~known], weight, sender), _SENT)

        return merge

    def span_parts(spans: np.ndarray, weight: int | None, sender: int) -> pa.Table:
        """Spans on their way back: one row for each part of the chunks, and in the end for each chunk."""
        part = spans[0] if weight is None else ((spans[0] >> 32) + (spans[0] & 0xFFFFFFFF)) % slots // weight
        sort = np.argsort(part, kind="stable")
        spans = spans[:, sort]
        return _table([(p, sender, b - a, _packed_rows(*spans[:, a:b])) for p, a, b in _by_part(part[sort])], _SPANS)

    def sort(key: tuple, table: pa.Table) -> pa.Table:
        """Spans that smaller documents have too."""
        (keys, order, chunk, start, size), text, spans = _received(table)
        at = np.cumsum(size) - size
        whole = _copies(text, at, size, order)
        spans = [spans, np.array([chunk[whole], start[whole], size[whole]])]
        if len(keys):
            _, group = np.unique(keys, return_inverse=True)
            open_ = np.flatnonzero(~whole & _covered(order, group)[1])
            count = size[open_] - length + 1
            stretch = np.repeat(open_, count)
            shift = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
            hit = _same_strings(text, at[stretch] + shift, group[stretch], order[stretch], length)
            if len(hit):
                hit.sort()
                fresh = np.ones(len(hit), dtype=bool)
                fresh[1:] = (hit[1:] != hit[:-1] + 1) | (stretch[hit[1:]] != stretch[hit[:-1]])
                first = np.flatnonzero(fresh)
                last = hit[np.append(first[1:], len(hit)) - 1]
                first = hit[first]
                own = stretch[first]
                spans.append(np.array([chunk[own], start[own] + shift[first], shift[last] - shift[first] + length]))
        return span_parts(np.concatenate(spans, axis=1), slot_weights[0] if len(slot_weights) > 1 else None, key[0].as_py())

    def bring_back(weight: int | None) -> Callable[[tuple, pa.Table], pa.Table]:
        def merge(key: tuple, table: pa.Table) -> pa.Table:
            return span_parts(_unpacked_rows(table["numbers"], table["found"].to_pylist(), 3), weight, key[1].as_py())

        return merge

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _Chunk(left)
        _, start, size = _unpacked_rows(right["numbers"], right["found"].to_pylist(), 3)
        by_start = np.argsort(start, kind="stable")
        start, end = start[by_start], np.maximum.accumulate((start + size)[by_start])
        doc = np.searchsorted(chunk.offsets, start, side="right") - 1
        fresh = np.ones(len(start), dtype=bool)
        fresh[1:] = (start[1:] > end[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(fresh)
        start, end, doc = start[first], end[np.append(first[1:], len(end)) - 1] if len(end) else end, doc[first]
        stays = np.ones(len(chunk.data), dtype=bool)
        for a, b in zip(start.tolist(), end.tolist()):
            stays[a:b] = False
        removed = np.zeros(len(chunk.ids), dtype=np.int64)
        np.add.at(removed, doc, end - start)
        rest = chunk.data[stays].tobytes()
        at = chunk.offsets - np.concatenate([[0], np.cumsum(removed)])
        kept = [rest[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        return pa.table({
            "doc_id": pa.array(chunk.ids, pa.int64()),
            "n_bytes": np.diff(chunk.offsets),
            "n_removed": removed,
            "n_spans": np.bincount(doc, minlength=len(chunk.ids)),
            "kept_sha256": [sha256(k).hexdigest() for k in kept],
            "kept": pa.array(kept, pa.binary()),
        })

    digits = chunks.mapInArrow(first_digits, "part long, sender long, found long, digits binary")
    shared = _shared_digits(digits, weights, bundles)
    by_chunk = chunks.groupBy("chunk")
    types = "part long, sender long, found long, bytes long, numbers binary, data binary"
    sent = by_chunk.cogroup(shared.groupBy("sender")).applyInArrow(send, types)
    for above, weight, senders in zip(weights, weights[1:], bundles):
        sent = sent.groupBy("part", _bundle(senders)).applyInArrow(hand_on(above, weight), types)
    types = "part long, sender long, found long, numbers binary"
    spans = sent.groupBy("part").applyInArrow(sort, types)
    for weight, senders in zip([*slot_weights[1:-1], None], _bundles(groups, len(slot_weights))):
        spans = spans.groupBy("part", _bundle(senders)).applyInArrow(bring_back(weight), types)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return by_chunk.cogroup(spans.groupBy("part")).applyInArrow(cut, result)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document, and a digest of what stays."""
    return remove_repeats(documents(spark, folder)).drop("kept")
