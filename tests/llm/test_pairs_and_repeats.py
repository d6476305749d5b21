"""Near-duplicate groups, repeated passages and edge-list components against brute force, on small invented texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from vitrine.llm import jaccard, repeats
from vitrine.llm.graph import components
from vitrine.llm.jaccard import similar_groups

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, row STRING, part INT"


def corpus(seed: int) -> list[tuple]:
    """Made-up documents: edited copies, shared passages, repetition, and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abéd ñX.") for _ in range(draw.randint(1, 6)))
    base = [" ".join(word() for _ in range(draw.randint(1, 120))) for _ in range(12)]
    texts = list(base)
    for text in base * 4:
        words = text.split(" ")
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [base[0] + base[1], "ab " * 90, "ab " * 70, None, "", "  \n ", "x", "x", base[2], base[2]]
    return [(i, t, None, "s", "clash", 7) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = corpus(seed)
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("seed,part_bytes,common", [(3, 1 << 20, 1000), (4, 700, 1000), (5, 700, 1)])
def test_cuts_equal_those_of_all_windows(spark, seed, part_bytes, common):
    rows = corpus(seed)
    seen, expected = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    cut = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), part_bytes=part_bytes, common_parts=common)
    assert {r.row.doc_id: bytes(r.kept) for r in cut.collect()} == expected


def test_rows_without_ids_and_repeated_rows(spark):
    text = "made up words that fill more than fifty bytes of text, all in all"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id LONG, text STRING")
    groups = sorted((r.doc_id or 0, r.component_id) for r in similar_groups(docs).collect())
    assert groups == [(0, None), (3, 3), (3, 3), (5, 3)]
    kept = sorted((r.row.doc_id or 0, len(r.kept)) for r in repeats.without_repeats(docs).collect())
    assert kept == [(0, 0), (3, len(text)), (3, len(text)), (5, 0)]


def test_short_phrases_that_texts_share_are_no_reason_to_send_them():
    draw = random.Random(8)
    noise = lambda size: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=size))
    phrases = [noise(20) for _ in range(200)]
    keys = []
    for i in range(2):
        text = "".join(noise(40) + phrase for phrase in phrases).encode()
        keys.append(repeats.Blocks(pa.table({"ref": [i], "doc": [i], "text": pa.array([text], pa.binary())}), 50).key)
    assert len(keys[0]) > 500 and not len(np.intersect1d(*keys))


def test_copies_send_their_segments_once():
    text = " ".join(f"w{i}" for i in range(300))
    sent = []
    for n in (1, 3000):
        batch = pa.RecordBatch.from_pydict({"doc_id": list(range(n)), "text": [text.encode()] * n})
        sent.append(sum(len(x) for out in jaccard._segmenter(5, 80, 4)(iter([batch])) for x in out["ids"].to_pylist()))
    assert sent[0] == sent[1] > 0


def test_large_groups_leave_a_task_without_their_pairs():
    sets = np.arange(5000, dtype=np.int64)
    shared = jaccard._shared_segments(pa.table({"keys": [np.full(5000, 7, np.uint32).tobytes()], "ids": [sets.tobytes()]}))
    assert shared.num_rows == 5000 and set(shared["members"].to_pylist()) == {5000}


def test_large_group_of_near_copies_and_of_copies(spark):
    common = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{common} end{i}") for i in range(10, 2510)] + [(i, common) for i in range(3000, 5500)] + [(1, "something else")]
    got = similar_groups(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()
    assert len(got) == len(rows) and {(r.doc_id == 1, r.component_id) for r in got} == {(True, 1), (False, 10)}


def test_texts_of_one_id_are_one_document(spark):
    rows = [(1, "a first made up text"), (3, "quite another one, made up too"), (3, "a first made up text")]
    assert {r.component_id for r in similar_groups(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()} == {1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert similar_groups(docs).isEmpty() and repeats.without_repeats(docs).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(1, i) for i in range(2, 9)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()}
    assert found == {**{i: 20 for i in range(20, 41)}, **{i: 1 for i in range(1, 9)}}


def test_large_cluster_of_which_some_are_far_from_the_first(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    draw = random.Random(6)
    # A chain: each text differs from the next in one word in a hundred, the ends share nothing.
    words = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(160):
        rows.append((i, " ".join(words), None, "s", "clash", 7))
        words[draw.randrange(100)] = f"x{i}"
    groups = {r.component_id for r in similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert groups == {0}


def test_near_copies_send_their_text_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 50)
    common = " ".join(f"w{i}" for i in range(60))
    texts = spark.createDataFrame([(i, f"{common} end{i}".encode()) for i in range(1000)], "doc_id LONG, text BINARY")
    clusters = texts.select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("component"))
    seen = spark.sparkContext.accumulator(0)
    compare = jaccard._comparer

    def counted(*args):
        run = compare(*args)
        return lambda table: (seen.add(table.num_rows), run(table))[1]

    monkeypatch.setattr(jaccard, "_comparer", counted)
    assert jaccard._verified(texts, clusters, 5, 80).count() == 999
    assert seen.value <= 1100
