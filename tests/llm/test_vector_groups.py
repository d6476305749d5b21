"""Groups of similar vectors against all pairs, on made-up vectors."""

import numpy as np
import pytest

from vitrine.llm import vector_groups
from vitrine.llm.vector_groups import Tables, similar_vectors

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, links INT, component LONG, copies INT"


def expected(rows, cosine=0.98):
    good = [(i, np.array(e, dtype=np.float64), l) for i, e, l, *_ in rows if i is not None and l is not None and e and None not in e and np.isfinite(e).all() and any(e)]
    links, group = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for k, (i, a, l) in enumerate(good):
        for j, b, m in good[:k]:
            if l == m and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {x: low if g == high else g for x, g in group.items()}
    return {i: (links[i], group[i], i is None or i == group[i]) for i in links}


def vectors(seed: int, length: int, n: int = 150):
    draw = np.random.default_rng(seed)
    base = draw.standard_normal((n // 5, length))
    rows = []
    for i in range(n):
        near = base[draw.integers(len(base))] + draw.standard_normal(length) * draw.choice([0, 0.05, 0.12, 0.2])
        rows.append((1000 - i, (near * draw.choice([1, 7])).astype(np.float32).tolist(), int(draw.integers(2)), 1, 1, 1))
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * length, [nan] + [1.0] * (length - 1), [inf] * length, [None] + [1.0] * (length - 1), rows[0][1] + [0.0]]
    rows += [(2000 + i, e, 0, 1, 1, 1) for i, e in enumerate(odd)]
    return rows + [(3000, rows[0][1], None, 1, 1, 1), (None, rows[0][1], 0, 1, 1, 1)]


@pytest.mark.parametrize("seed,length,block", [(1, 24, 2000), (2, 64, 2000), (3, 3, 2000), (4, 24, 6)])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, seed, length, block):
    monkeypatch.setattr(vector_groups, "BLOCK", block)
    rows = vectors(seed, length)
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    want = expected(rows)
    want[None] = (0, None, True)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want


def test_pairs_at_the_limit_meet():
    draw = np.random.default_rng(5)
    for n, length in ((1000, 64), (10**6, 64), (10**9, 128)):
        a, b = draw.standard_normal((2, 20_000, length))
        b -= a * ((a * b).sum(axis=1) / (a * a).sum(axis=1))[:, None]
        b *= np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)[:, None]
        tables = Tables.planned(n, length, 0.98, 1e-5)
        kind = np.zeros(len(a), dtype=np.int64)
        found = vector_groups.first_shared(tables.keys(a, kind), tables.keys(0.98 * a + np.sqrt(1 - 0.98**2) * b, kind))
        assert (found != vector_groups._NONE).mean() > 0.999, (tables.hashes, tables.copies)


def test_table_without_rows_and_with_one_vector_many_times(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, 0, 0, 0) for i in range(3, 3003)], SCHEMA)
    assert {(r.n_links, r.component_id) for r in similar_vectors(same).collect()} == {(2999, 3)}
