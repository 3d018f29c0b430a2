"""Words of Arrow text columns as numpy arrays of positions and hashes.

Texts are read where Arrow holds them, as UTF-8 bytes, without a Python string per word. Words are
runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | _U64(1)
_SLICE_BYTES = 1 << 22
_POWERS: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the differences between 64-bit numbers over all their bits; one to one."""
    x = (x ^ (x >> _U64(33))) * _U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U64(33))) * _U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U64(33))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, kept between calls."""
    if not _POWERS or len(_POWERS[0]) < size:
        room = max(size, 1 << 20)
        _POWERS[:] = [
            np.concatenate([[_U64(1)], np.cumprod(np.full(room - 1, factor, dtype=np.uint64))])
            for factor in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return _POWERS[0], _POWERS[1]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``; equal bytes have equal hashes.

    Much data is taken in slices, which are small if ``starts`` is in order.
    """
    if len(data) > _SLICE_BYTES and len(starts):
        low, high = int(starts.min()), int(ends.max())
        if high - low > _SLICE_BYTES and len(starts) > 1:
            half = len(starts) // 2
            return np.concatenate([range_hashes(data, starts[part], ends[part]) for part in (slice(half), slice(half, None))])
        data, starts, ends = data[low:high], starts - low, ends - low
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes, as ``range_hashes`` gives it."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[: len(sums) - size])


@dataclass
class Words:
    """The words of some texts: word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the
    words ``first[t]`` up to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and where each text's runs begin.

        A text with fewer words has one run, of all of them; a text without words has none.
        """
        words, counts = self.hashes(), self.counts()
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        begin = np.concatenate([[0], np.cumsum(runs)])
        text = np.repeat(np.arange(len(counts)), runs)
        at = self.first[text] + (np.arange(begin[-1]) - begin[text])
        total = np.zeros(len(at), dtype=np.uint64)
        padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
        for k in range(size):
            inside = at + k < self.first[text + 1]
            total = total * _U64(_BASE) + np.where(inside, padded[at + k], _U64(0))
        return mixed(total), begin


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts in them; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE, cuts: np.ndarray | None = None
) -> Words:
    """The words of texts that stand back to back in ``data``.

    ``between`` says for each of the 256 bytes whether it separates words. At the positions
    ``cuts`` a new word begins in any case.
    """
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    starts = np.flatnonzero(~space[1:-1] & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(~space[1:-1] & (space[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def portions(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in portions of about ``size`` bytes: ``(from, to, data, offsets)``.

    A longer text is a portion of its own. This bounds the arrays that are built per portion.
    """
    data, offsets = utf8(column)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
