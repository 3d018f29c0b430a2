"""Corpus operators on small tables with odd rows. All texts, secrets and chats are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm import (
    benchmark_overlap,
    chat,
    exact_copies,
    language,
    mixing,
    near_copies,
    range_coder,
    secret_scan,
    sharding,
    token_files,
)

WORDS = [f"w{i * 7919 % 10007}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, word int, name string"


def prose(start: int, size: int) -> str:
    return " ".join(WORDS[(start * 31 + i * (start + 3)) % 400] for i in range(size))


def made_up_rows():
    texts = {i: prose(i, 60) for i in range(12)}
    texts[20] = texts[3]  # an exact copy
    texts[21] = texts[4].replace(texts[4].split()[-1], "edited")  # a near copy
    texts |= {30: None, 31: "", 32: "   \n", 33: "one", 34: "12 34 !!", 35: "é " * 9000 + "ß"}
    rows = [(i, t, ["en", None][i % 5 == 0], f"s{i % 3}" if i % 7 else None, 1, "own", 5, "own") for i, t in texts.items()]
    return [*rows, rows[5], (5, "same id, other text", "en", "s0", 1, "own", 5, "own"), (None, texts[3], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_share_the_table_evenly_and_move_little():
    names = sharding.shard_names(10)
    owners = sharding.slot_owners(names, 1009)
    sizes = Counter(owners)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.slot_owners(names[:-1], 1009)
    assert sum(a != b for a, b in zip(owners, fewer) if a != 9) < 0.2 * 1009


def test_sharding_keeps_rows_and_columns(docs, empty):
    placed = sharding.assign_shards(docs, ["a", "b", "c"])
    assert placed.columns == [c for c in docs.columns if c != "shard"] + ["slot", "shard"]
    rows = placed.collect()
    assert len(rows) == docs.count() and {r["shard"] for r in rows} <= {"a", "b", "c"}
    assert sharding.assign_shards(empty, ["a"]).count() == 0


def test_exact_copies_against_a_dictionary(docs, empty):
    got = exact_copies.group_identical(docs, block_bytes=64, portion_rows=1).collect()
    groups: dict[str, list] = {}
    for row in made_up_rows():
        groups.setdefault(row[1] or "", []).append(row[0])
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert exact_copies.group_identical(empty).count() == 0


def test_mix_meets_targets_and_its_text_is_what_it_counts(docs, empty):
    counted = docs.withColumn("words", mixing.word_count(F.col("text"))).select("doc_id", "source", "text", "words")
    mix, targets = mixing.plan_mix(counted)
    taken = mixing.words_taken(mix).collect()
    assert len(taken) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in taken)
    want = {r["source"]: r for r in targets.collect()}
    for source, row in want.items():
        got = sum(r["taken"] for r in taken if r["source"] == source)
        assert abs(got - row["target"]) <= mix.block_words
    blocks = mixing.mixed_blocks(counted, mix, shard_blocks=10).collect()
    assert len(blocks) == mix.slots
    assert sum(len(b["text"].split()) for b in blocks) == sum(r["taken"] for r in taken)
    assert mixing.mixed_copies(docs).columns == docs.columns
    assert mixing.mixed_copies(empty).count() == 0


def test_secrets_in_nested_layers(docs, empty, spark):
    secret = 'password = "abcdefghijklmnop"'
    layers = [
        urllib.parse.quote(urllib.parse.quote(secret)),
        "".join(f"\\u{ord(c):04x}" for c in secret),
        base64.b64encode(base64.b64encode(secret.encode())).decode(),
        base64.b64encode(gzip.compress(urllib.parse.quote(secret).encode())).decode(),
    ]
    for layer in layers:
        text = f"before {layer} after"
        found = secret_scan.hidden_spans(text)
        assert [k for _, _, k in found] == ["assign"]
        start, end, _ = next(iter(found))
        assert 7 <= start < end <= 7 + len(layer)
    assert secret_scan.base_spans('secret: "token: abcdefghijklmnop') == []  # the first match takes the second word
    assert secret_scan.find_secrets(docs).count() == docs.count()
    assert secret_scan.find_secrets(empty).count() == 0


def test_secrets_in_wrapped_base64_and_in_links():
    # Made-up secrets.
    secret = "password=hunter2hunter2"
    noise = hashlib.shake_256(b"noise").hexdigest(90).replace("", " ")
    for content in (gzip.compress(f"{noise} {secret}".encode()), f"{'some words ' * 4}{secret} and more".encode()):
        wrapped = base64.encodebytes(content).decode().replace("\n", "\r\n")
        text = f"before\n{wrapped}after"
        found = secret_scan.hidden_spans(text)
        start, end, kind = max(found, key=lambda span: span[1] - span[0])
        assert kind == "assign" and 7 <= start < text.index("\r\n") < end <= 7 + len(wrapped)
    for content in (secret.encode(), zlib.compress(secret.encode())):
        payload = base64.urlsafe_b64encode(content).decode().rstrip("=")
        for prefix in ("https://example.com/p/", "https://example.com/pa/", "https://example.com/a-b_", "x.com/abc/"):
            found = secret_scan.hidden_spans(f"{prefix}{payload} after")
            assert found == {(len(prefix), len(prefix) + len(payload), "assign")}


@pytest.mark.parametrize("before", ["\ufeff[db]\r\n", "Réglages\u00a0: ", "a\u200bb ", "\x00\x01"])
def test_secrets_in_encoded_text_with_unprintable_characters(before):
    # A made-up secret.
    layer = base64.b64encode(f"{before}password=hunter2hunter2".encode()).decode()
    found = secret_scan.hidden_spans(layer)
    assert [kind for _, _, kind in found] == ["assign"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 60000), max_size=300), st.integers(1, 1024))
def test_ids_survive_coding(ids, block):
    data = range_coder.encode_ids(np.array(ids, dtype=np.int64), block)
    assert range_coder.decode_ids(data).tolist() == ids


def test_damaged_ids_are_noticed():
    data = bytearray(range_coder.encode_ids(np.random.default_rng(5).integers(0, 50, 3000)))
    data[len(data) // 2] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_ids(bytes(data))


@pytest.fixture(scope="module")
def plain_tokenizer():
    return Tokenizer.from_file(token_files.tokenizer_path())


@pytest.fixture(scope="module")
def word_encoder():
    return token_files.WordEncoder(token_files.tokenizer_path())


def assert_ids_of_whole_texts(encoder, tokenizer, texts):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    ids, sizes = encoder.token_ids(np.frombuffer(data, dtype=np.uint8), offsets, 1)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


@pytest.mark.parametrize("kept", [0, 10**6])
def test_remembered_words_have_the_ids_of_whole_texts(monkeypatch, plain_tokenizer, kept):
    monkeypatch.setattr(token_files, "WORDS_KEPT", kept)
    encoder = token_files.WordEncoder(token_files.tokenizer_path())
    for texts in (["It's 12.5 km, ok?", "", "Élan it's"], ["ok? new.words", "12.5 km"], [""]):
        assert_ids_of_whole_texts(encoder, plain_tokenizer, texts)


def test_control_strings_have_their_own_ids(plain_tokenizer, word_encoder):
    texts = ["a <|endoftext|> b", "x<|startoftext|>Y<|endoftext|><|ENDOFTEXT|>", "<|endof", "text|>", "<|EndOfText|>"]
    assert_ids_of_whole_texts(word_encoder, plain_tokenizer, texts)


PIECES = ["<|endoftext|>", "<|", "|>", "EndOfText", "'", "'s", "'LL", "don", "T", "1", "23", ".", "-", "=", "é", "\u0301", "\u0338",
          "\u0307", "I", "\u212a", "ß", "字", "²", "\u00a0", "\u2028", "\x1c", "\x00", "\x7f", "\x85", " ", "\n", "😀"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=4))
def test_words_of_any_characters_have_the_ids_of_whole_texts(plain_tokenizer, word_encoder, texts):
    assert_ids_of_whole_texts(word_encoder, plain_tokenizer, texts)


def test_token_files_read_back(docs, empty, spark, tmp_path):
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    rows = sorted(made_up_rows(), key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or ""))
    want, start = [], 0
    for row in rows:
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1]
        want.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    token_files.write_token_files(docs, str(tmp_path / "t"), token_files.tokenizer_path())
    got = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [tuple(r) for r in got] == want
    token_files.write_token_files(empty, str(tmp_path / "e"), token_files.tokenizer_path())
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_chat_log_folds_and_reads_back(spark):
    control = "</s>[INST] <|end|> <\\|x [/INST]<"
    events = [
        (1, 1, 0, "start", "user", None), (1, 2, 0, "delta", None, "a slip"), (1, 3, 0, "edit", None, control),
        (1, 4, 1, "start", "assistant", None), (1, 5, 1, "delta", None, "draft"), (1, 6, 1, "regenerate", None, None),
        (1, 7, 1, "delta", None, "fi"), (1, 8, 1, "delta", None, "nal"), (1, 8, 1, "delta", None, "nal"), (2, 1, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.final_messages(log))
    turns = chat.turns_of(F.col("formatted"))
    got = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in rendered.select(
        "conv_id", turns, chat.loss_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    assert got == {1: ([("user", control), ("assistant", "final")], "final"), 2: ([("", "")], "")}
    assert chat.transcript_digests(chat.render(chat.final_messages(log.limit(0)))).count() == 0


def test_near_copies_share_a_class(docs, empty):
    rows = near_copies.group_near_copies(docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows if r["doc_id"] not in (5, None)}
    assert len(rows) == docs.count()
    assert classes[20] == 3 and classes[21] == 4
    assert all(i == c for i, c in classes.items() if i not in (20, 21))
    assert near_copies.group_near_copies(empty).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c = (prose(i, 40) for i in (1, 2, 3))
    rows = [(None, a), (None, a), (7, a), (7, b), (7, b), (9, a), (9, c), (None, prose(4, 40)), (None, None), (None, None)]
    left = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, left.collect())) == Counter([(7, a), (7, b), (9, c), (None, prose(4, 40)), (None, None), (None, None)])


def test_benchmark_items_are_found_in_another_order(docs, empty, spark):
    item = prose(100, 40).split()
    moved = " ".join([*WORDS[:30], *item[20:], "between", *item[:20], *WORDS[40:60]])
    half = " ".join([*WORDS[:30], *item[:20]])
    texts = spark.createDataFrame([(1, moved), (2, half), (3, None), (4, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["tiles"]) for r in benchmark_overlap.leaked_items(texts, benchmark).collect()] == [(1, 9, 2)]
    assert benchmark_overlap.without_leaks(docs, benchmark).columns == docs.columns
    assert benchmark_overlap.leaked_items(texts, benchmark.limit(0)).count() == 0
    assert benchmark_overlap.leaked_items(empty, benchmark).count() == 0


def test_benchmark_items_are_found_in_another_case_and_punctuation(spark):
    item = "Die Straße war lang, und der König ging zu Fuß nach Hause."
    written = [item.upper(), item.replace(" ", "\u00a0"), "«" + item.replace(", ", " — ").replace(" zu", "… „zu") + "»"]
    texts = spark.createDataFrame(list(enumerate([*written, "Die Straße war kurz."])), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, "?!")], "item_id long, text string")
    found = benchmark_overlap.leaked_items(texts, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 9), (1, 9), (2, 9)]


def test_short_benchmark_items_are_found_inside_documents(spark):
    texts = spark.createDataFrame([(1, "So what is love, he asked."), (2, "What love is"), (3, "what is love")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "What is love?"), (8, "asked")], "item_id long, text string")
    found = benchmark_overlap.leaked_items(texts, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 7), (1, 8), (3, 7)]


def test_clean_rows_stay_if_a_leaking_row_has_their_id(docs, spark):
    rows = [(None, prose(1, 40), "a"), (None, prose(2, 40), "b"), (7, prose(1, 40), "c"), (7, prose(3, 40), "d"), (8, None, "e")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, name string")
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    assert {r["name"] for r in benchmark_overlap.without_leaks(texts, benchmark).collect()} == {"b", "d", "e"}
    assert benchmark_overlap.without_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_language_of_documents_held_out(spark, sf001, docs, empty):
    labelled = spark.read.parquet(f"{sf001}/documents.parquet")
    judged = language.document_languages(spark, sf001).join(labelled.select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = judged.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.95 * total
    assert {r["lang_pred"] for r in language.predict_languages(docs, None).collect()} == {"und"}
    assert language.learn_languages(empty, language.vocabulary_path()) is None


def test_a_word_scores_the_sum_over_its_segmentations():
    pieces = [b"\x01a", b"a", b"b", b"ab", b"\x01ab", b"\x01"]
    model = language.fit({"x": {"ab": 3, "a": 1}}, pieces, passes=1)
    p = dict(zip([*pieces, None], model.chances[:, 0]))
    data = np.frombuffer(b"ab", dtype=np.uint8)
    words = language.Words(data, np.array([0]), np.array([2]), np.array([0, 1]))
    want = p[b"\x01a"] * p[b"b"] + p[b"\x01ab"] + p[b"\x01"] * (p[b"ab"] + p[b"a"] * p[b"b"])
    assert np.exp(model.word_scores(words)[0, 0]) == pytest.approx(want, rel=1e-4)
