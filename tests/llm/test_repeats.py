"""Removal of repeated passages against a direct search. All texts are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest

from crashlens.llm import repeats

LAST = 2**63 - 1


def by_search(rows, length):
    """The same answer from a dictionary of all strings."""
    data = [(LAST if i is None else i, (text or "").encode()) for i, text in rows]
    first = {}
    for number, text in data:
        for at in range(len(text) - length + 1):
            piece = text[at : at + length]
            first[piece] = min(first.get(piece, LAST), number)
    result = []
    for (number, text), (doc_id, _) in zip(data, rows):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < number:
                gone[at : at + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result.append((doc_id, len(text), sum(gone), spans, sha256(kept).hexdigest()))
    return sorted(result, key=str)


def made_up_rows():
    common = "a line that many of these texts share, word for word, é and ü included. "
    other = "another passage, which stands in a few of them only and is longer than the first one. "
    rows = [(i, f"text {i} " + common * (i % 3) + f"own words {i * 7919} " + other * (i % 2) + "end") for i in range(40)]
    rows += [(7, rows[7][1]), (7, rows[8][1]), (None, rows[5][1]), (50, None), (51, ""), (52, "short"), (53, "ab" * 400)]
    return [*rows, (54, "ba" * 300), (55, common[:49]), (56, common[:50]), (57, "x" * 30_000 + common)]


@pytest.mark.parametrize("length", [50, 20])
def test_same_as_a_direct_search_over_many_chunks(spark, length):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = repeats.remove_repeats(docs, length).drop("kept").collect()
    assert sorted((tuple(r) for r in got), key=str) == by_search(rows, length)


def test_same_in_many_passes(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FAN", 3)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 4000)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(12)
    got = repeats.remove_repeats(docs).drop("kept").collect()
    assert sorted((tuple(r) for r in got), key=str) == by_search(rows, 50)


def test_rows_of_a_pass_follow_the_input():
    for groups in (1, 32, 33, 5000, 25_000_000):
        total, weights = repeats._passes(groups)
        assert groups <= total < 2 * groups + repeats.FAN
        assert weights[-1] == 1
        assert all(above // below <= repeats.FAN for above, below in zip([total, *weights], weights))


def test_stretches_are_copies_only_if_their_bytes_agree(monkeypatch):
    monkeypatch.setattr(repeats, "range_hashes", lambda data, start, end: np.zeros(len(start), dtype=np.uint64))
    data = np.frombuffer(b"first textfirst textother text", dtype=np.uint8)
    at, size = np.array([0, 10, 20]), np.array([10, 10, 10])
    assert repeats._copies(data, at, size, np.array([1, 2, 3])).tolist() == [False, True, False]


def test_a_document_longer_than_a_step(spark):
    line = "a passage of this made-up text that is longer than fifty bytes. "
    rows = [(1, line), (2, "".join(f"{i:07d} " for i in range(150_000)) + line + "".join(f"{i:07x}." for i in range(150_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert got[1].n_removed == 0
    assert (got[2].n_removed, got[2].n_spans) == (len(line), 1)
    assert bytes(got[2].kept).decode() == rows[1][1].replace(line, "")


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
