"""Operators against brute force on random rows, with small time buckets so carries cross buckets."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from playlog.operators.sweep import running_totals
from playlog.operators.temporal import asof_join, band_join, interval_join

KEYS = st.sampled_from(["a", "b", None])
rows_l = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 60))), max_size=25)
rows_r = st.lists(st.tuples(KEYS, st.integers(0, 60), st.integers(0, 999)), max_size=25)


def _left(spark, rows):
    return spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "lid int, lk string, ls long")


def _right(spark, rows):
    return spark.createDataFrame([(j, k, t, t * 1000 + f) for j, (k, t, f) in enumerate(rows)],
                                 "rid int, rk string, rs long, ro long")


@settings(max_examples=12, deadline=None)
@given(rows_l, rows_r, st.integers(0, 3), st.one_of(st.none(), st.integers(1, 12)), st.sampled_from(["all", "one"]))
def test_asof_join(spark, lrows, rrows, slack, tol, ties):
    out = asof_join(_left(spark, lrows), _right(spark, rrows), ["lk"], ["rk"], "ls", "rs", "ro",
                    slack=slack, tolerance=tol, how="left", bucket_seconds=7, ties=ties)
    got = Counter((r.lid, r.rid) for r in out.collect())
    want = Counter()
    for i, (k, s) in enumerate(lrows):
        cands = [(j, o) for j, (rk, t, f) in enumerate(rrows) for o in [t * 1000 + f]
                 if k is not None and rk == k and s is not None and -slack <= s - t and (tol is None or s - t < tol)]
        if not cands:
            want[(i, None)] += 1
            continue
        best = max(o for _, o in cands)
        winners = [j for j, o in cands if o == best]
        if ties == "all":
            for j in winners:
                want[(i, j)] += 1
        else:
            # Exactly one of the tied rows is returned.
            got_i = [j for (li, j), n in got.items() if li == i for _ in range(n)]
            assert len(got_i) == 1 and got_i[0] in winners
            want[(i, got_i[0])] += 1
    assert got == want


@settings(max_examples=12, deadline=None)
@given(rows_l, rows_r, st.integers(-5, 5), st.integers(1, 15), st.sampled_from(["inner", "left"]))
def test_band_join(spark, lrows, rrows, lower, width, how):
    upper = lower + width
    out = band_join(_left(spark, lrows), _right(spark, rrows), ["lk"], ["rk"], "ls", "rs", lower, upper, how=how,
                    bucket_seconds=4)
    got = Counter((r.lid, r.rid) for r in out.collect())
    want = Counter()
    for i, (k, s) in enumerate(lrows):
        hit = [j for j, (rk, t, _) in enumerate(rrows)
               if k is not None and rk == k and s is not None and lower <= s - t < upper]
        for j in hit:
            want[(i, j)] += 1
        if not hit and how == "left":
            want[(i, None)] += 1
    assert got == want


@settings(max_examples=12, deadline=None)
@given(rows_l, st.lists(st.tuples(KEYS, st.integers(0, 60), st.one_of(st.none(), st.integers(0, 30))), max_size=12))
def test_interval_join(spark, lrows, ivs):
    iv = spark.createDataFrame([(j, k, a, None if d is None else a + d) for j, (k, a, d) in enumerate(ivs)],
                               "iid int, ik string, st long, en long")
    out = interval_join(_left(spark, lrows), iv, ["lk"], ["ik"], "ls", "st", "en", bucket_seconds=6)
    got = Counter((r.lid, r.iid) for r in out.collect())
    want = Counter((i, j) for i, (k, s) in enumerate(lrows) for j, (ik, a, d) in enumerate(ivs)
                   if k is not None and ik == k and s is not None and d is not None and a <= s < a + d)
    assert got == want


def test_interval_join_with_far_ends(spark):
    """Intervals of a second, a week and 8,000 years meet the same points without a copy for each minute."""
    far = 253_000_000_000
    points = spark.createDataFrame([(i, "a", s) for i, s in enumerate((5, 400_000, far - 1, far))], "lid int, lk string, ls long")
    spans = spark.createDataFrame([(0, "a", 5, 6), (1, "a", 0, 604_800), (2, "a", 0, far)], "iid int, ik string, st long, en long")
    out = interval_join(points, spans, ["lk"], ["ik"], "ls", "st", "en")
    assert sorted((r.lid, r.iid) for r in out.collect()) == [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(0, 60), st.integers(-3, 3)), max_size=25), rows_l)
def test_running_totals(spark, events, queries):
    ev = spark.createDataFrame([(k, t, v) for k, t, v in events], "k string, t long, v long")
    q = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(queries)], "qid int, k string, t long")
    out = running_totals(ev.withColumn("t", ev["t"] * 1_000_000), q.withColumn("t", q["t"] * 1_000_000),
                         ["k"], "t", ["v"], bucket_seconds=7)
    got = {r.qid: r.v for r in out.collect()}
    want = {i: sum(v for ek, et, v in events if k is not None and t is not None and ek == k and et <= t)
            for i, (k, t) in enumerate(queries)}
    assert got == want
