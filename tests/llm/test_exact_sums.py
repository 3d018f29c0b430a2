"""Sums, tiles and unpacked layers of any size, against direct computations. Texts and secrets are made up."""

from __future__ import annotations

import base64
import gzip
import os
import random
import zlib
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from crashlens.llm import benchmark_overlap, language, secret_scan
from crashlens.llm.words import split_words, utf8


def log_of_all_segmentations(word: bytes, pieces: list[bytes], chances: np.ndarray) -> list[float]:
    """Adds up every way to cut a word, in numbers that don't vanish."""
    text, number = b"\x01" + word, {piece: i for i, piece in enumerate(pieces)}
    reached = [[Decimal(1)] * chances.shape[1]]
    for end in range(1, len(text) + 1):
        total = [Decimal(0)] * chances.shape[1]
        for begin in range(max(0, end - 25), end):
            steps = [number[text[begin:end]]] if text[begin:end] in number else []
            for step in steps + [-1] * (end - begin == 1):
                total = [t + r * Decimal(float(c)) for t, r, c in zip(total, reached[begin], chances[step])]
        reached.append(total)
    return [float(total.ln()) for total in reached[-1]]


def test_words_of_any_length_score_the_sum_over_all_segmentations():
    rng = np.random.default_rng(0)
    pieces = sorted({bytes(rng.integers(97, 100, rng.integers(1, 7)).astype(np.uint8)) for _ in range(60)} | {b"\x01ab", b"\x01", b"c" * 20})
    chances = rng.random((len(pieces) + 1, 3)) / 10
    chances[-1] = 1e-9
    model = language.LanguageModel(["x", "y", "z"], language.PieceTable.of(pieces), chances)
    # Letters up to "c" are in pieces and leave no natural cut; "d" and "e" are unknown.
    words = [bytes(rng.integers(97, top, size).astype(np.uint8)) for size in (1, 3, 47, 59, 150, 350, 1200) for top in (100, 102)]
    split = split_words(*utf8(pa.array([word.decode() for word in words], pa.large_string())), language._NO_LETTER)
    for word, scores in zip(words, model.word_scores(split)):
        assert scores == pytest.approx(log_of_all_segmentations(word, pieces, chances), rel=1e-9)


def tiles_by_trying_all(item: list, text: list, least: int) -> list[tuple[int, int, int]]:
    free_item, free_text, tiles = [True] * len(item), [True] * len(text), []
    while True:
        found = []
        for b in range(len(text)):
            for a in range(len(item)):
                size = 0
                while a + size < len(item) and b + size < len(text) and item[a + size] == text[b + size] and free_item[a + size] and free_text[b + size]:
                    size += 1
                found.append((a, b, size))
        longest = max((size for *_, size in found), default=0)
        if longest < least:
            return tiles
        for a, b, size in found:
            if size == longest and all(free_item[a : a + size]) and all(free_text[b : b + size]):
                free_item[a : a + size] = free_text[b : b + size] = [False] * size
                tiles.append((a, b, size))


def test_tiles_equal_those_found_by_trying_all():
    rng = random.Random(1)
    for _ in range(150):
        item, text = ([rng.randint(1, 3) for _ in range(rng.randint(1, size))] for size in (20, 25))
        got = benchmark_overlap.greedy_tiles(np.array(item, dtype=np.uint64), np.array(text, dtype=np.uint64), 3)
        assert got == tiles_by_trying_all(item, text, 3)


def test_a_repeated_word_makes_one_tile():
    item, text = (np.full(size, 7, dtype=np.uint64) for size in (400, 200_000))
    assert benchmark_overlap.greedy_tiles(item, text, 5) == [(0, 0, 400)]


def test_items_in_scripts_without_spaces_are_found(spark):
    item = "東京の天気は晴れで気温は二十度です"
    docs = [(1, f"昨日の記事によると{item}と書かれていた。"), (2, "大阪の天気は雨でした。気温は十度です。"), (3, None)]
    found = benchmark_overlap.leaked_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string")
    )
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found.collect()] == [(1, 9, 1.0)]


def test_unpacked_data_is_searched_to_its_end(monkeypatch):
    monkeypatch.setattr(secret_scan, "WINDOW_BYTES", 2000)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 200)
    secret = "password=hunter2hunter2"
    noise = " ".join(random.Random(4).choices(["some", "words", "to", "fill"], k=3000))
    for at in (0, 1990, len(noise)):
        content = f"{noise[:at]} {secret} {noise[at:]}".encode()
        for packed in (gzip.compress(content), zlib.compress(gzip.compress(zlib.compress(content)))):
            payload = base64.b64encode(packed).decode().rstrip("=")
            assert secret_scan.hidden_spans(f"see {payload} there") == {(4, 4 + len(payload), "assign")}
    broken = base64.b64encode(gzip.compress(content)[:-20]).decode()
    assert secret_scan.hidden_spans(broken) == set()
    escaped = "%20" + noise * 3 + " password%3Dhunter2hunter2"
    assert {kind for *_, kind in secret_scan.hidden_spans(escaped)} == {"assign"}


def test_all_stages_run_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    words = {"en": "the of and house water which people never against under".split(), "de": "der und nicht haus wasser welche leute niemals gegen unter".split()}
    texts = {i: (" ".join(rng.choices(words[lang], k=80)), lang) for i in range(60) for lang in [("en", "de")[i % 2]]}
    item = " ".join(rng.choices(words["en"], k=40))
    texts |= {100: (texts[3][0] + " more", "de"), 101: (f"{texts[4][0]} {item}", "en"), 102: ("12 34", None), 103: (None, "en")}
    rows = [(i, text, lang, f"s{i % 3}", len(text or "")) for i, (text, lang) in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
    assert {r["doc_id"] for r in docs.collect()} == set(range(60))
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in mixed.collect()} <= set(range(60))
    assert mixed.where("shard IS NULL").count() == 0 < mixed.count()
