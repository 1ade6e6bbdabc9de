import math

import numpy as np
import pytest

from playlog.llm import inner_product
from playlog.llm.inner_product import highest_products, quantised


def _found(frame):
    got = {}
    for r in frame.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def _brute(rows, query, k):
    own = dict.fromkeys(rows[query][0], 0)
    for t, w in zip(*rows[query]):
        own[t] += w
    scores = [(-sum(w * own.get(t, 0) for t, w in zip(*row)), i) for i, row in rows.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_chunks_and_batches_merge(monkeypatch):
    monkeypatch.setattr(inner_product, "BATCH_ROWS", 7)
    rng = np.random.default_rng(5)
    rows = {i: ([0, 1, int(rng.integers(40))], rng.integers(-2, 3, size=3).tolist()) for i in range(500)}
    ids = rng.permutation(500)
    all_rows = inner_product.SparseRows(ids, np.full(500, 3), np.array([rows[i][0] for i in ids]).ravel(),
                                        np.array([rows[i][1] for i in ids]).ravel())
    best = inner_product.Best(next(all_rows.parts(50)), 5)
    for chunk in all_rows.parts(16):
        best.meet(chunk)
    got = {}
    for batch in best.rows():
        for r in batch.to_pylist():
            got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    assert got == {i: _brute(rows, i, 5) for i in ids[:50].tolist()}


@pytest.mark.parametrize("rare", [False, True])
def test_equals_brute_force(spark, monkeypatch, rare):
    monkeypatch.setattr(inner_product, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(3)
    rows = {}
    for i in map(int, rng.permutation(900)):
        terms = rng.integers(500 if rare else 6, size=rng.integers(9)).tolist()      # some repeat within a row
        rows[i] = (terms, rng.integers(-3, 4, size=len(terms)).tolist())
    rows |= {i: ([1, 2, 3], [2, 2, 2]) for i in range(900, 1300)}                     # a very common row
    rows |= {1300: ([1], [1 << 40]), 1301: ([1], [1 << 22])}
    frame = spark.createDataFrame([(i, t, w) for i, (t, w) in rows.items()], "id long, terms array<int>, weights array<long>")
    odd = spark.createDataFrame([(None, [1], [9]), (5000, None, [9]), (5020, [1, None], [9, 9]), (5040, [1], [None]),
                                 (5060, [1], [9, 9])], frame.schema)
    got = _found(highest_products(frame.union(odd).union(frame.where("id < 50")), frame.union(odd).where("id % 20 = 0"), 7))
    assert got == {i: _brute(rows, i, 7) for i in rows if i % 20 == 0}


def test_vectors_in_64ths(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(size=12) / 4).tolist() for i in range(300)} | {300: [0.0] * 12, 301: [1.0, -0.001]}
    odd = [(400, None), (420, [1.0, None]), (440, [math.nan]), (460, [math.inf])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 AS terms")
    rows = quantised(frame)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    got = _found(highest_products(rows, rows.where("id % 20 = 0")))
    for q in range(0, 301, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:20]]
    assert not got


def test_few_or_no_rows(spark):
    rows = spark.createDataFrame([(0, [1], [2]), (1, [1], [3])], "id long, terms array<int>, weights array<long>")
    assert _found(highest_products(rows, rows)) == {0: [(1, 6)], 1: [(0, 6)]}
    assert highest_products(rows.where("id < 0"), rows).count() == highest_products(rows, rows.where("id < 0")).count() == 0
