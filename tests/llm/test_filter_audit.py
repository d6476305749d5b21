"""The filter audit against filters that are really applied in every order, on made-up texts."""

import random
import re
from fractions import Fraction
from itertools import permutations

import pytest

from vitrine.llm.filter_audit import audit, failures, shapley

DOCS = "doc_id LONG, text STRING, part STRING, digest STRING, A INT, n_words INT"


def corpus(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = [None, "", " \n", "X" * 500, "É" * 30 + "AAA", "a#b", "same same"]
    for _ in range(60):
        pool = [f"w{i}" for i in range(draw.choice([40, 400]))]
        text = draw.choice([" ", "\n", "\t\x0b "]).join(draw.choice(pool) for _ in range(draw.choice([20, 99, 100, 101, 150])))
        texts.append(text.upper() if draw.random() < 0.2 else text + draw.choice(["", "", " $5", " a|b", " x"]))
    texts += draw.choices(texts, k=40)
    return [(i, t, draw.choice(["en", "de", "", "only"][: 3 + (i == 5)]), "clash", 1, 2) for i, t in enumerate(texts)]


def fails(i: int, text: str, rows) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        name
        for name, failed in zip("ABCDE", (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text),
            any(j < i and (t or "") == text for j, t, *_ in rows),
        ))
        if failed
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_every_step_equals_filters_applied_in_turn(spark, seed):
    rows = corpus(seed)
    draw = random.Random(seed)
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(rows), 2)}
    want, shares = {}, {}
    for part in {r[2] for r in rows}:
        own = [(i, fails(i, t or "", rows)) for i, t, p, *_ in rows if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order):
                gone = [(i, x) for i, x in left if f in x]
                left = [(i, x) for i, x in left if f not in x]
                of = [labels.get(i, (0, 0)) for i, _ in gone]
                want[part, order, step + 1] = (
                    len(left), len(gone), sum(f in x for _, x in own) - len(gone), sum(x == f for _, x in own),
                    sum(q == 1 for q, _ in of), sum(t == 1 for _, t in of),
                )
                shares[part, f] = shares.get((part, f), 0) + len(gone)
    table = spark.createDataFrame([(i, *l) for i, l in labels.items()] + [(None, 1, 1)], "doc_id LONG, quality INT, toxic INT")
    got = audit(failures(spark.createDataFrame(rows, DOCS)), table).collect()
    assert len(got) == len(want)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)


def test_shapley_values_are_means_over_all_orders():
    draw = random.Random(3)
    for k in range(1, 6):
        gains = [draw.randrange(-50, 50) for _ in range(1 << k)]
        orders = list(permutations(range(k)))
        mean = [Fraction(0)] * k
        for order in orders:
            group = 0
            for i in order:
                mean[i] += Fraction(gains[group | 1 << i] - gains[group], len(orders))
                group |= 1 << i
        assert shapley(gains) == mean


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    none = spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT")
    assert audit(failures(spark.createDataFrame([], DOCS)), none).isEmpty()
    rows = [(None, "a", "x", "", 1, 1), (3, "a", "x", "", 1, 1), (3, "a", "x", "", 1, 1), (5, "a", None, "", 1, 1)]
    failed = failures(spark.createDataFrame(rows, DOCS))
    assert sorted((r.doc_id or 0, r.E) for r in failed.collect()) == [(0, False), (3, False), (3, False), (5, True)]
    assert {r.part for r in audit(failed, none).collect()} == {"x", None}
