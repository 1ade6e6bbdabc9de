from collections import defaultdict

import pytest

from playlog.llm import mixing


def _targets(sizes, share=1.5, weights=(5, 2, 1), most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, goal = set(), share * sum(sizes.values())
    while True:
        rest = goal - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        out = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if out[s] >= most * sizes[s]}
        if not over:
            return out | {s: most * sizes[s] for s in full}
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 37 + 1), ["a", "a", "a", "b", "B", None][i % 6]) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "only empty"), (5002, "\t \n", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS size").cache()


def test_targets_and_taken_words(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2 and (r.size or not r.copies)
    want = _targets(dict(sizes))
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 37 for s in sizes)


def test_reruns_agree_and_seeds_differ(docs):
    pick = lambda seed, parts: {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(parts), seed=seed).collect()}
    assert pick(1, 2) == pick(1, 5) != pick(2, 2)


def test_preferred_documents_are_taken_more_often(docs):
    from pyspark.sql import functions as F
    liked = F.when(F.col("doc_id") % 2 == 0, 3.0)
    rows = mixing.mix_sources(docs.where("source = 'a'"), total_share=0.5, preference=liked).collect()
    copies = [sum(r.copies for r in rows if r.doc_id % 2 == odd) for odd in (0, 1)]
    assert copies[0] > 2 * copies[1] > 0


def test_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
