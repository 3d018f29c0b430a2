"""Compression of token ids by adaptive prediction and range coding.

Ids are cut into blocks of equal length, and every block starts with an empty model, so blocks can
be read on their own. A block lists its different ids once, in order of appearance, and codes the
place of each id in that list. Three predictions are mixed, each weighed by how well it did so far
in the block: what followed the last two ids before, what followed the last one, and the
frequencies of all ids. The range coder then spends few bits on what the model expects.

A step handles one id of every block at once, as numpy operations over all blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd

BLOCK_IDS = 1024

_HEAD = "<4sQIII"  # format, ids, blocks, ids per block, bytes per listed id
_FORMAT = b"ids2"
_U64 = np.uint64
_WORD = _U64(32)
_MASK = _U64(0xFFFFFFFF)
#: An interval never gets smaller than this; the model's totals stay far below it.
_LEAST = _U64(1 << 30)
_TRUST_BITS = 12
_TRUST = 1 << _TRUST_BITS
_TRUST_PACE = 5


class _Coder:
    """The interval of each block; ``words`` is what is written or, if given, read."""

    def __init__(self, blocks: int, room: int, words: np.ndarray | None = None):
        self.low = np.zeros(blocks, dtype=np.uint64)
        self.range = np.full(blocks, 2**64 - 1, dtype=np.uint64)
        self.reading = words is not None
        self.words = words if self.reading else np.zeros((blocks, room), dtype=np.uint32)
        self.at = np.zeros(blocks, dtype=np.int64)
        if self.reading:
            self.code = words[:, 0].astype(np.uint64) << _WORD | words[:, 1]
            self.at += 2

    def divide(self, total: np.ndarray) -> None:
        """Cuts the interval of each block into ``total`` equal units."""
        self.unit = self.range // total.view(np.uint64)

    def value(self, total: np.ndarray) -> np.ndarray:
        """The unit in which the code of each block lies."""
        return np.minimum(((self.code - self.low) // self.unit).view(np.int64), total - 1)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Goes on with ``size`` units from ``start`` on."""
        low = self.low + self.unit * start.view(np.uint64)
        wide = self.unit * size.view(np.uint64)
        settled = (low ^ (low + (wide - _U64(1)))) <= _MASK
        # A small interval across a word boundary is cut off there, which settles its first word.
        small = np.flatnonzero((wide < _LEAST) & ~settled)
        if len(small):
            wide[small] = (~low[small] + _U64(1)) & _MASK
            settled[small] = True
        own = np.flatnonzero(settled)
        if len(own):
            top = low[own]
            if self.reading:
                self.code[own] = self.code[own] << _WORD | self.words[own, self.at[own]]
            else:
                self.words[own, self.at[own]] = top >> _WORD
            self.at[own] += 1
            low[own] = top << _WORD
            wide[own] = np.minimum(wide[own], _MASK) << _WORD
        self.low, self.range = low, wide

    def finish(self) -> None:
        every = np.arange(len(self.low))
        for word in (self.low >> _WORD, self.low & _MASK):
            self.words[every, self.at] = word
            self.at += 1


class _Frequencies:
    """How often each place was coded, by block.

    The counts are brought up to date now and then. Places listed since then count once each, and
    the next new one counts a quarter of all that are known. Only ``searched`` ones can ``find``.
    """

    def __init__(self, places: np.ndarray, searched: bool):
        self.places, self.searched = places, searched
        self.base = np.arange(places.shape[1]) * BLOCK_IDS
        self.counts = np.zeros(places.shape[1] * BLOCK_IDS, dtype=np.int16)
        self.counted, self.due = 0, 16
        self.known = np.zeros(places.shape[1], dtype=np.int64)
        self.known_then = self.known
        self.shares = np.zeros(len(self.counts), dtype=np.int32)  # counts of all smaller places, then its own
        self.sorted = np.zeros(1, dtype=np.int16)

    def total(self, step: int) -> np.ndarray:
        if step >= self.due:
            self._count(step)
        return self.counted + self.known - self.known_then + self.known // 4 + 1

    def _count(self, step: int) -> None:
        for row in self.places[self.counted : step]:
            self.counts[self.base + row] += 1
        table = self.counts.reshape(-1, BLOCK_IDS)
        self.shares = ((np.cumsum(table, axis=1, dtype=np.int32) - table) << 16 | table).ravel()
        if self.searched:
            self.sorted = np.sort(self.places[:step].T.astype(np.int16), axis=1, kind="stable").ravel()
        self.counted, self.due, self.known_then = step, step + max(16, step // 2), self.known.copy()
        self.begin = np.arange(len(self.base)) * step

    def find(self, value: np.ndarray) -> np.ndarray:
        """The place whose share of the total has ``value``."""
        later = self.known_then + np.minimum(value - self.counted, self.known - self.known_then)
        if not self.counted:
            return later
        return np.where(value < self.counted, self.sorted.take(self.begin + np.minimum(value, self.counted - 1)), later)

    def share(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of ``place`` begins and how large it is."""
        later, new = place >= self.known_then, place == self.known
        counted = self.shares.take(self.base + place)
        start = np.where(later, self.counted + place - self.known_then, counted >> 16)
        size = np.where(later, np.where(new, self.known // 4 + 1, 1), counted & 0xFFFF)
        self.known = self.known + new
        return start, size


def _run(coder: _Coder, places: np.ndarray) -> None:
    """Codes ``places``, a row per step and a column per block, or fills it when reading."""
    length, blocks = places.shape
    frequencies = _Frequencies(places, searched=coder.reading)
    base = frequencies.base
    after_one = np.full(blocks * BLOCK_IDS, -1, dtype=np.int16)
    after_two = np.full(blocks * BLOCK_IDS, -1, dtype=np.int16)
    # The chance of each prediction, where it has one, in parts of _TRUST.
    chance_two, chance_one = np.full((2, blocks), _TRUST // 2)
    last, before = np.zeros((2, blocks), dtype=np.int64)
    for step in range(length):
        one, two = base + last, base + ((last * 37 + before * 641) & (BLOCK_IDS - 1))
        guess_two, guess_one = after_two.take(two), after_one.take(one)
        has_two, has_one = guess_two >= 0, (guess_one >= 0) & (guess_one != guess_two)
        trust_two = (1 + chance_two) * has_two
        trust_one = (1 + ((_TRUST - 2 - trust_two) * chance_one >> _TRUST_BITS)) * has_one
        both = trust_two + trust_one
        total = frequencies.total(step)
        guesses = both * total
        coder.divide(total << _TRUST_BITS)
        if coder.reading:
            value = coder.value(total << _TRUST_BITS)
            is_two, guessed = value < trust_two * total, value < guesses
            is_one = guessed & ~is_two
            place = frequencies.find(np.maximum(value - guesses, 0) // (_TRUST - both))
            now = np.where(guessed, np.where(is_two, guess_two, guess_one), place)
            places[step] = now
        else:
            now = places[step]
            is_two, is_one = has_two & (guess_two == now), has_one & (guess_one == now)
            guessed = is_two | is_one
        start, size = frequencies.share(now)
        start = np.where(guessed, trust_two * is_one * total, guesses + (_TRUST - both) * start)
        size = np.where(guessed, np.where(is_two, trust_two, trust_one) * total, (_TRUST - both) * size)
        coder.narrow(start, size)
        chance_two += (is_two * _TRUST - chance_two >> _TRUST_PACE) * has_two
        chance_one += (is_one * _TRUST - chance_one >> _TRUST_PACE) * (has_one & ~is_two)
        after_two[two] = after_one[one] = now.astype(np.int16)
        before, last = last, now


def encode_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """``ids`` (below 2^31) as bytes that ``decode_ids`` reads. ``block_ids`` is 1024 at most."""
    if not 0 < block_ids <= BLOCK_IDS:
        raise ValueError("a block has 1 to 1024 ids")
    blocks = -(-len(ids) // block_ids)
    length = -(-len(ids) // blocks) if blocks else 0
    listed = "<u2" if len(ids) and ids.max() < 1 << 16 else "<u4"
    head = struct.pack(_HEAD, _FORMAT, len(ids), blocks, length, np.dtype(listed).itemsize)
    if not blocks:
        return head
    table = np.zeros(blocks * length, dtype=np.int64)
    table[: len(ids)] = ids
    keys = table + (np.repeat(np.arange(blocks), length) << 32)
    places, fresh = pd.factorize(keys)  # numbered in order of appearance
    distinct = np.bincount(fresh >> 32, minlength=blocks)
    places = places.reshape(blocks, length) - (np.cumsum(distinct) - distinct)[:, None]
    table = table.reshape(blocks, length)
    coder = _Coder(blocks, length + 2)
    _run(coder, np.ascontiguousarray(places.T))
    coder.finish()
    sums = [zlib.crc32(row.astype("<u4").tobytes()) for row in table]
    written = np.arange(coder.words.shape[1]) < coder.at[:, None]
    index = np.array([coder.at, distinct, sums]).astype("<u4")
    return b"".join([head, index.tobytes(), (fresh & 0xFFFFFFFF).astype(listed).tobytes(), coder.words[written].astype("<u4").tobytes()])


def _filled(values: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """Rows of ``sizes`` values each, with zeros behind them."""
    table = np.zeros((len(sizes), room), dtype=values.dtype)
    table[np.arange(room) < sizes[:, None]] = values
    return table


def decode_ids(data: bytes) -> np.ndarray:
    """The ids given to ``encode_ids``; ValueError if a block doesn't match its checksum."""
    form, count, blocks, length, listed = struct.unpack_from(_HEAD, data)
    if form != _FORMAT:
        raise ValueError("not a block of token ids")
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    at = struct.calcsize(_HEAD)
    index = np.frombuffer(data, "<u4", 3 * blocks, at).reshape(3, blocks).astype(np.int64)
    at += 12 * blocks
    distinct = index[1]
    fresh = np.frombuffer(data, f"<u{listed}", distinct.sum(), at).astype(np.uint32)
    words = np.frombuffer(data, "<u4", index[0].sum(), at + listed * len(fresh))
    coder = _Coder(blocks, 0, _filled(words, index[0], int(index[0].max()) + 2))
    places = np.zeros((length, blocks), dtype=np.int64)
    _run(coder, places)
    # Damaged data may name places that are not listed; the checksums tell.
    places = np.minimum(places, distinct - 1) + np.cumsum(distinct) - distinct
    table = fresh[np.ascontiguousarray(places.T)]
    for block, (row, expected) in enumerate(zip(table, index[2])):
        if zlib.crc32(row.astype("<u4").tobytes()) != expected:
            raise ValueError(f"block {block} is damaged")
    return table.ravel()[:count]
