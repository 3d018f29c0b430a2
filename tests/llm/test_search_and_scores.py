"""Search, shared openings and word scores against direct computations. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.lexical_search import SharedSums, rank_documents
from crashlens.llm.prefix_trie import prefix_trie, subtree_totals
from crashlens.llm.word_model import WordModel

CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def made_up_texts(count: int, seed: int = 3) -> list[str | None]:
    """Texts of two invented languages, with capitals, marks, copies, and odd ones among them."""
    rng = random.Random(seed)
    languages = [[f"{a}{b}" for a in starts for b in ends] for starts, ends in (("Ka ti Mu re".split(), "n r st".split()), ("öl je Ça".split(), "ik um es ot".split()))]
    texts = []
    for _ in range(count):
        words = [word.replace(" ", "") for word in rng.choices(rng.choice(languages), k=rng.randint(1, 40))]
        texts.append("".join(word + rng.choice([" ", ", ", "-", "\n"]) for word in words))
    return [*texts, *texts[:5], None, "", " .,- ", "日本語 ÉA éa", "kan " * 3000]


# ---------------------------------------------------------------------------------------------
# Search


def terms(text: str | None) -> list[str]:
    return [word.translate(CAPITALS) for word in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked_directly(docs: list[tuple], queries: dict, top: int) -> set[tuple]:
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total, documents = sum(own.total() for _, own in held), len(held)
    having = Counter(word for _, own in held for word in own)
    rows = set()
    for key, text in queries.items():
        weights = {w: math.floor(1000 * math.log((2 * documents + 2) / (2 * having[w] + 1))) for w in set(terms(text))}
        scores = []
        for doc_id, own in held:
            longer = 100 - 50 + 50 * own.total() * documents // total
            score = sum(w * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * longer)) for t, w in weights.items() if own[t])
            if score:
                scores.append((-score, doc_id))
        rows |= {(key, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.mark.parametrize("top", [3, 500])
def test_ranks_equal_a_direct_computation(spark, monkeypatch, top):
    monkeypatch.setattr("crashlens.llm.lexical_search.BLOCK_WORDS", 60)  # so that there are several blocks
    docs = list(enumerate(made_up_texts(300)))
    queries = {i: text for i, text in enumerate(made_up_texts(12, seed=4))}
    table = spark.createDataFrame(docs, "doc_id int, text string").withColumn("score", F.lit("another column"))
    asked = spark.createDataFrame([*queries.items(), (0, queries[0])], "item_id int, text string")
    got = rank_documents(table, asked, top=top).collect()
    assert len(got) == len({tuple(row) for row in got})
    assert {tuple(row) for row in got} == ranked_directly(docs, queries, top)


def test_search_without_documents_or_queries(spark):
    some = spark.createDataFrame([(1, "kan ti")], "doc_id int, text string")
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(some.limit(0), asked).count() == 0
    assert rank_documents(some, asked.limit(0)).count() == 0
    nothing = spark.createDataFrame([(None, None)], "doc_id int, text string")
    assert rank_documents(nothing.union(some), asked).collect()[0]["doc_id"] == 1


def test_shared_words_are_added_once():
    sets = [{0, 1, 2, 3}, {0, 1, 2, 4}, {0, 1, 2}, {5}, set()]
    plan = SharedSums.mine(sets, 6)
    whole = {i: {i} for i in range(6)}
    for number, (a, b) in enumerate(plan.pairs, 6):
        assert not whole[a] & whole[b]
        whole[number] = whole[a] | whole[b]
    assert [set().union(*(whole[s] for s in own)) for own in plan.queries] == sets
    assert {0, 1, 2} in whole.values()
    assert len(plan.pairs) + sum(map(len, plan.queries)) < sum(map(len, sets))


# ---------------------------------------------------------------------------------------------
# Shared openings


def trie_directly(members: set[int], rows: list[tuple]) -> set[tuple]:
    turns = {c: [] for c in members}
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    nodes, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(turns):
        for depth in range(len(turns[conv_id]) + 1):
            nodes[tuple(turns[conv_id][:depth])].append(conv_id)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, out = {}, {}, set()
    for path in sorted(nodes, key=len, reverse=True):
        own = nodes[path]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(own) - 1) * len(path[-1][1].encode() if path else b"")
        ends = ",".join(str(c) for c in own if len(turns[c]) == len(path))
        parent = nodes[path[:-1]][0] if path else None
        out.add((own[0], len(path), parent, len(own), len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_the_trie_equals_one_built_directly(spark):
    rng = random.Random(8)
    rows = [(c, t if t else None, rng.choice(["user", None]), rng.choice(["Hé", "", None])) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(1000, t, "user", "long") for t in range(150)]
    members = {r[0] for r in rows} | {-7, 2000}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation")], "conv_id int, turn int, role string, text string")
    listed = spark.createDataFrame([(c,) for c in [*members, -7, None]], "conv_id int")
    got = [tuple(row) for row in prefix_trie(listed, turns).collect()]
    assert len(got) == len(set(got))
    assert set(got) == trie_directly(members, rows)
    assert prefix_trie(listed.limit(0), turns.limit(0)).count() == 0


def test_totals_of_any_tree(spark):
    """Several roots, a long chain, a node with many children, and branches at random."""
    rng = random.Random(2)
    parents = {n: n - 1 if n < 80 else 5 if n < 200 else rng.randrange(n) for n in range(1, 300)} | {0: None, 300: None}
    totals = {n: n for n in parents}
    for node in sorted(parents, reverse=True):
        if parents[node] is not None:
            totals[parents[node]] += totals[node]
    nodes = spark.createDataFrame([(n, p, n) for n, p in parents.items()], "node long, parent long, amount long")
    assert {r["node"]: r["amount"] for r in subtree_totals(nodes, ["amount"]).collect()} == totals


# ---------------------------------------------------------------------------------------------
# Word scores


def words_and_end(text: str | None) -> list[str]:
    return [word.translate(CAPITALS) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</end>"]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = made_up_texts(600)
    return texts, WordModel.fit(spark.createDataFrame([(t,) for t in texts], "text string"))


def test_counts_and_base_scores_equal_a_direct_computation(spark, corpus, monkeypatch):
    texts, model = corpus
    monkeypatch.setattr("crashlens.llm.word_model.FREQUENT_SHARE", 20)  # so that most words meet their counts in the join
    counts = Counter(word for text in texts for word in words_and_end(text))
    new = [*texts[-9:], *made_up_texts(40, seed=9), "never seen kan"]
    docs = spark.createDataFrame(list(enumerate(new)), "doc_id int, text string").withColumn("model", F.lit(1))
    rows = {row["doc_id"]: row for row in model.score(docs, ("doc_id", "model")).collect()}
    assert len(rows) == len(new)
    for doc_id, text in enumerate(new):
        words = words_and_end(text)
        base = sum(math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1)) for word in words)
        row = rows[doc_id]
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(word in counts for word in words))
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(base)


def test_each_known_word_has_its_share_of_one_class(corpus):
    _, model = corpus
    own = {word: place for place, word in enumerate(model.classes.own.view(np.int64).tolist())}
    sizes = np.zeros(len(model.classes.sizes))
    for row in model.counts.collect():
        sizes[own.get(row["word"], row["ending"])] += row["count"]
    assert sizes.tolist() == model.classes.sizes.tolist()
    assert sizes.sum() == model.words


def test_words_in_context_are_likelier_than_by_frequency_alone(spark, corpus):
    _, model = corpus
    docs = spark.createDataFrame([(text,) for text in made_up_texts(200, seed=77)[:200]], "text string")
    scores = model.score(docs, ()).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (scores[0] - scores[1]) / scores[2] > 0.05


def test_a_model_of_nothing(spark):
    none = spark.createDataFrame([], "text string")
    model = WordModel.fit(none)
    row = model.score(spark.createDataFrame([(1, "kan")], "doc_id int, text string")).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (2, 0, 0, 0.0, 0.0)
    assert model.score(none.withColumn("doc_id", F.lit(1))).count() == 0
