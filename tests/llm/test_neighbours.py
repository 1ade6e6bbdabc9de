import numpy as np

from playlog.llm import neighbours


def _brute(ids, vectors, query, k):
    d = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
    d[ids == query] = np.inf
    return [(int(ids[i]), d[i]) for i in np.lexsort((ids, d))[:k] if np.isfinite(d[i])]


def test_exact_with_factor_one_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack((rng.normal(size=(1500, 6)), np.ones((400, 6)), np.round(rng.normal(size=(400, 6)))))
    vectors[~vectors.any(axis=1)] = 1
    ids = rng.permutation(len(vectors))
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    odd = [(90000, None), (90100, [0.0] * 6), (90200, [float("nan")] + [1.0] * 5), (90300, [None] * 6), (90400, [float("inf")] * 6), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS rank")
    got = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 100 = 0"), factor=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {int(i) for i in ids if i % 100 == 0}
    for query, found in got.items():
        want = _brute(ids, vectors, query, 10)
        assert [i for i, _ in found] == [i for i, _ in want]
        assert np.allclose([s for _, s in found], [s for _, s in want], rtol=1e-12)


def test_relaxed_search_keeps_its_recall():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(10, 32))
    vectors = centres[rng.integers(10, size=5000)] + rng.normal(scale=0.5, size=(5000, 32))
    tree = neighbours.VantagePointTree(vectors)
    ids, some = np.arange(5000), np.arange(0, 5000, 100)
    found, _ = tree.search(ids, some, vectors[some], 10, 1.1)
    hits = sum(len({i for i, _ in _brute(ids, vectors, q, 10)} & set(f)) for q, f in zip(some, found.tolist()))
    assert hits >= 0.95 * 10 * len(some)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [4.0, 6.0])], schema)
    rows = neighbours.nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in rows] == [(1, 1, 0.0), (2, 2, 5.0)]
    empty = spark.createDataFrame([], schema)
    assert neighbours.nearest(empty, empty).count() == 0
