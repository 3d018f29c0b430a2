"""Documents that contain benchmark items, also with their passages in another order.

Each document is tiled with each item it shares a run of words with. The longest match that is
still free is marked first, then the next, so that no word belongs to two tiles; matches are
found by comparing rolling hashes of word runs. An item counts as leaked when the tiles cover
enough of it, wherever in the document they stand. Letter case and punctuation make no difference.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.storage import documents
from crashlens.llm.words import Words, mixed, portions, powers, split_words, utf8

TILE_WORDS = 5
COVERAGE = 0.8
#: Bytes of benchmark text that are sent to the executors at a time.
BENCHMARK_BYTES = 8 << 20
#: Bytes that separate words: all of ASCII but letters and digits.
_NO_WORD = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Punctuation and spaces outside ASCII.
_WIDE_MARKS = "[" + "".join(c for c in map(chr, range(128, 0x110000)) if unicodedata.category(c)[0] in "PZ") + "]+"
#: Letters of scripts that put no spaces between words. Each counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_LEAKS = "doc_id long, item_id long, coverage double, tiles long"


def _plain_words(texts: pa.Array) -> Words:
    """The words of ``texts`` in one letter case, without punctuation."""
    read = [(t or b"").decode(errors="replace").casefold() for t in texts.cast(pa.large_binary()).to_pylist()]
    # ASCII is left to ``_NO_WORD``.
    spaced = pc.replace_substring_regex(pa.array(read, pa.large_string()), _WIDE_MARKS, " ")
    if (utf8(spaced)[0] >= 0xE0).any():
        spaced = pc.replace_substring_regex(spaced, _UNSPACED, r" \1 ")
    return split_words(*utf8(spaced), _NO_WORD)


def greedy_tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Longest-first, non-overlapping common runs of two sequences: ``(item at, text at, size)``.

    Both hold one hash per word. The greatest length of a common free run is found by halving, as every
    run holds shorter ones. Equal runs are never paired with each other, so words that repeat cost no more.
    """
    tiles = []
    item_runs, text_runs = _Runs(item), _Runs(text)
    longest = min(len(item), len(text))
    while longest >= least and _shared(item_runs, text_runs, least):
        size, above = least, longest + 1
        while above - size > 1:
            middle = (size + above) // 2
            size, above = (middle, above) if _shared(item_runs, text_runs, middle) else (size, middle)
        longest = size
        waiting: dict[int, list[int]] = {}
        for at, run in zip(*(x[::-1].tolist() for x in item_runs.free_runs(size))):
            waiting.setdefault(run, []).append(at)
        starts, runs = text_runs.free_runs(size)
        met = np.isin(runs, np.fromiter(waiting, dtype=np.uint64, count=len(waiting)))
        end = 0
        for b, run in zip(starts[met].tolist(), runs[met].tolist()):
            places = waiting.get(run)
            while b >= end and places:
                a = places.pop()
                if item_runs.free[a : a + size].all():
                    item_runs.free[a : a + size] = text_runs.free[b : b + size] = False
                    tiles.append((a, b, size))
                    end = b + size
            if places is not None and not places:
                del waiting[run]
                if not waiting:
                    break
    return tiles


class _Runs:
    """Runs of words in a sequence, of any size, by rolling hashes; and which words are still free."""

    def __init__(self, words: np.ndarray):
        self.free = np.ones(len(words), dtype=bool)
        self.up, self.down = powers(len(words) + 1)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed(words) * self.up[: len(words)])])

    def free_runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``size`` words that are wholly free."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[size:] == taken[: len(taken) - size])
        return starts, mixed((self.sums[starts + size] - self.sums[starts]) * self.down[starts])


def _shared(one: _Runs, other: _Runs, size: int) -> bool:
    return bool(np.isin(one.free_runs(size)[1], other.free_runs(size)[1]).any())


def _near_seeds(seeds: np.ndarray, size: int, reach: int) -> np.ndarray:
    """Word positions within ``reach`` of a seed, so that a long text is cut to what matters."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, np.maximum(seeds - reach, 0), 1)
    np.add.at(change, np.minimum(seeds + reach, size), -1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def _leaks(words: Words, items: dict, coverage: float) -> Iterator[tuple[int, int, float, int]]:
    """Leaked items of some texts: ``(text, item, share of the item's words, tiles)``."""
    hashes = words.hashes()
    for least, index in items["runs"].items():
        runs, begin = words.shingles(least)
        place = np.searchsorted(index["seeds"], runs)
        place[place == len(index["seeds"])] = 0
        found = np.flatnonzero(index["seeds"][place] == runs)
        text_of = np.searchsorted(begin, found, side="right") - 1
        for text in np.unique(text_of):
            seeds = found[text_of == text]
            low, high = index["from"][place[seeds]], index["to"][place[seeds]]
            rank = np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            owners = index["owners"][np.repeat(low, high - low) + rank]
            at = np.repeat(seeds - begin[text], high - low)
            own = hashes[words.first[text] : words.first[text + 1]]
            for item in np.unique(owners):
                wanted = items["words"][item]
                near = _near_seeds(at[owners == item], len(own), least)
                # Words that are left out between two seeds become a gap that matches nothing.
                gaps = np.flatnonzero(np.diff(near) > 1) + 1
                tiles = greedy_tiles(wanted, np.insert(own[near], gaps, np.uint64(0)), least)
                share = sum(size for _, _, size in tiles) / len(wanted)
                if share >= coverage:
                    yield int(text), int(item), share, len(tiles)


def _prepared(texts: list[str | None], tile_words: int) -> dict:
    """Word hashes of benchmark items and indexes from their runs of words to the items.

    There is an index for runs of ``tile_words`` words and one for each length of shorter items.
    """
    words = _plain_words(pa.array(texts, pa.large_string()))
    hashes = words.hashes()
    run_words = np.minimum(words.counts(), tile_words)
    indexes = {int(size): _run_index(words, run_words == size, int(size)) for size in np.unique(run_words[run_words > 0])}
    return {"words": [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])], "runs": indexes}


def _run_index(words: Words, chosen: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """The different runs of ``size`` words of the ``chosen`` texts, and which texts have each."""
    runs, begin = words.shingles(size)
    owner = np.repeat(np.arange(len(chosen)), np.diff(begin))
    runs, owner = runs[chosen[owner]], owner[chosen[owner]]
    order = np.lexsort((owner, runs))
    runs, owner = runs[order], owner[order]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[fresh], owner[fresh]
    seeds, start = np.unique(runs, return_index=True)
    return {"seeds": seeds, "from": start, "to": np.append(start[1:], len(runs)), "owners": owner}


def _sent_items(benchmark: DataFrame, tile_words: int) -> Iterator[Broadcast]:
    """Ids and prepared texts of the items, in groups of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    groups = int(size // BENCHMARK_BYTES) + 1
    for group in range(groups):
        # A group is an even share of a benchmark that was measured above.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        prepared = _prepared([r["text"] for r in rows], tile_words)
        yield benchmark.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], prepared))


def _batch_leaks(texts: pa.Array, prepared: dict, coverage: float) -> Iterator[tuple[int, int, float, int]]:
    """As ``_leaks``, for a column of texts."""
    for start, end, _, _ in portions(texts):
        for text, item, share, tiles in _leaks(_plain_words(texts[start:end]), prepared, coverage):
            yield start + text, item, share, tiles


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, tile_words: int = TILE_WORDS
) -> DataFrame:
    """Which documents contain which items: ``doc_id, item_id, coverage, tiles``.

    Only pairs in which tiles of at least ``tile_words`` words cover ``coverage`` of the item are
    returned, so clean documents have no row. An item with fewer words than a tile is one tile, and
    leaks where all its words stand in a row. NULL texts and texts without words, on either side,
    match nothing. Repeated documents or items each have their own rows.

    Items go to the executors in groups of bounded size, each group as one pass over ``docs``.
    """
    result = None
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    for sent in _sent_items(benchmark, tile_words):

        def search(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, prepared = sent.value
            for batch in batches:
                ids = batch.column(0)
                found = [(ids[text].as_py(), names[item], *rest) for text, item, *rest in _batch_leaks(batch.column(1), prepared, coverage)]
                if found:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage", "tiles"])

        part = texts.mapInArrow(search, _LEAKS)
        result = part if result is None else result.unionByName(part)
    return result


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, tile_words: int = TILE_WORDS
) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, all columns kept.

    Each row is judged by its own text, so ids may be missing or repeated.
    """
    at, schema = docs.columns.index("text"), docs.schema
    for sent in _sent_items(benchmark, tile_words):

        def clean(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[text for text, *_ in _batch_leaks(batch.column(at), sent.value[1], coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, schema)
    return docs


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains an item of the benchmark, with the item."""
    return leaked_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
