"""Ranked search against a plain scan of all documents, on made-up texts."""

import math
import random
import re

import numpy as np
import pytest

from vitrine.llm import search as module
from vitrine.llm.search import BallTree, Best, Vectors, search

DOCS = "doc_id LONG, text STRING, item_id STRING, score INT, n INT"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, k):
    """Every document scored for every query, straight from the definition."""
    held = [(i, terms(t)) for i, t, *_ in docs]
    n_docs, n_words = sum(bool(w) for _, w in held), sum(len(w) for _, w in held)
    having = {}
    for _, own in held:
        for t in set(own):
            having[t] = having.get(t, 0) + 1
    asked = {}
    for item, text in queries:
        if item is not None and text is not None:
            asked.setdefault(item, set()).update(terms(text))
    found = {}
    for item, wanted in asked.items():
        scores = []
        for i, own in held:
            m = 50 + 50 * len(own) * n_docs // n_words if own else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m))
                for t in wanted & set(own)
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        found |= {(item, rank + 1): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return found


def corpus(seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(80)] + ["É", "Ünder", "ABC", "abc", "9"]
    text = lambda n: draw.choice([" ", ", ", "-"]).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    texts = [text(draw.choice([1, 5, 40, 300])) for _ in range(300)]
    texts += texts[:40] + [None, "", "?!", texts[3] + " only"]
    docs = [(7 * i % 1009, t, "clash", 1, 2) for i, t in enumerate(texts)] + [(None, texts[0], "", 0, 0)]
    queries = [(i, text(draw.choice([1, 4, 30]))) for i in range(12)] + [(3, "only É"), (20, None), (21, ""), (22, "unheard"), (None, "w1")]
    return docs, queries


@pytest.mark.parametrize("seed,pass_bytes,tree_terms", [(1, 1 << 18, 1 << 21), (2, 100, 200)])
def test_ranking_equals_a_scan_of_all_documents(spark, monkeypatch, seed, pass_bytes, tree_terms):
    monkeypatch.setattr(module, "TREE_TERMS", tree_terms)
    docs, queries = corpus(seed)
    got = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id INT, text STRING"), 10, pass_bytes).collect()
    want = ranked(docs, queries, 10)
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == want and len(got) == len(want)


def test_no_document_scores_more_than_its_balls_allow():
    draw = np.random.default_rng(4)
    size = draw.integers(1, 12, 400)
    rows = [np.sort(draw.choice(50, n, replace=False)) for n in size]
    vectors = Vectors(np.arange(400), size, np.concatenate(rows), draw.integers(1, 10**12, size.sum()))
    tree = BallTree(vectors, 50, leaf=4)
    for _ in range(30):
        asked = np.sort(draw.choice(50, draw.integers(1, 9), replace=False))
        scores = np.array([vectors.row(i, 50)[asked].sum() for i in range(400)]).astype(np.int64)
        best = Best(5)
        scored = tree.search(asked, best)
        order = np.lexsort((np.arange(400), -scores))[:5]
        assert best.ids.tolist() == [i for i in order if scores[i]] and scored < 400
        assert tree.bounds(asked)[0] >= scores.max()


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id STRING, text STRING")
    some = spark.createDataFrame([(1, "a b")], "doc_id LONG, text STRING")
    asked = spark.createDataFrame([("q", "a")], "item_id STRING, text STRING")
    assert search(docs, items, 5).isEmpty() and search(docs, asked, 5).isEmpty() and search(some, items, 5).isEmpty()
    assert [tuple(r)[:3] for r in search(some, asked, 5).collect()] == [("q", 1, 1)]
