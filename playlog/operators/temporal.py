"""Temporal joins over an equality key and whole-second times.

Logs share no session key that is unique, and the keys they do share (RTSP
sequence numbers, asset and card) repeat heavily.  A plain equi-join followed by
a time filter would put every row of a hot key into one task and compare all of
its pairs.  These operators add a time bucket to the equality key, so a task
only ever holds the rows of one key that are close in time:

* ``band_join``: all pairs with ``lower <= left - right < upper``.
* ``interval_join``: all pairs with ``start <= at < end``.
* ``asof_join``: for each left row the latest right row inside a window, found
  with a running maximum over the union of both sides, never by joining pairs.

Times are whole seconds (``long``); orders are any monotone ``long`` that refines
the seconds, such as epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"
_W = "__width"
# Each level of interval buckets is this many times as wide as the one below.
_WIDER = 64
_LEVELS = 6


def _floor_div(x: Column, w: int | Column) -> Column:
    w = w if isinstance(w, Column) else F.lit(w)
    return ((x - F.pmod(x, w)) / w).cast("long")


def _keys_equal(lkeys: Sequence[str], rkeys: Sequence[str], lp: str, rp: str) -> Column:
    cond = F.lit(True)
    for lk, rk in zip(lkeys, rkeys):
        cond = cond & (F.col(f"{lp}.{lk}") == F.col(f"{rp}.{rk}"))
    return cond


def band_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
              left_sec: str, right_sec: str, lower: int, upper: int, how: str = "inner",
              bucket_seconds: int | None = None) -> DataFrame:
    """All pairs with equal keys and ``lower <= left_sec - right_sec < upper``.

    Column names of the two sides must be disjoint.  ``how`` is 'inner' or
    'left'; a left row without a partner keeps null right columns.  Null keys
    and null times match nothing.

    Each left row sits in one time bucket; each right row is copied into the
    (at most two, with the default width) buckets of the left rows it can
    match, so the join is an equi-join on (key, bucket) with the band as a
    residual condition, and an outer join stays exact.
    """
    if upper <= lower:
        raise ValueError("empty band")
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    w = bucket_seconds or (upper - lower)
    # A right row at t matches left rows at s in [t + lower, t + upper - 1].
    lb = left.withColumn(_B, _floor_div(F.col(left_sec), w))
    rb = right.withColumn(_B + "_r", F.explode(F.sequence(_floor_div(F.col(right_sec) + F.lit(lower), w),
                                                          _floor_div(F.col(right_sec) + F.lit(upper - 1), w))))
    cond = _keys_equal(left_keys, right_keys, "l", "r") & (F.col(f"l.{_B}") == F.col(f"r.{_B}_r"))
    diff = F.col(f"l.{left_sec}") - F.col(f"r.{right_sec}")
    cond = cond & (diff >= F.lit(lower)) & (diff < F.lit(upper))
    return lb.alias("l").join(rb.alias("r"), cond, how).drop(_B, _B + "_r")


def interval_join(points: DataFrame, intervals: DataFrame, point_keys: Sequence[str],
                  interval_keys: Sequence[str], at: str, start: str, end: str,
                  bucket_seconds: int = 60) -> DataFrame:
    """Inner join of each point with every interval of its key where ``start <= at < end``.

    Intervals are split into time buckets, so a long-lived or hot key never lands
    in one task whole.  Longer intervals use wider buckets, so none is copied more
    than about 64 times however far its end lies; points look into each width that
    some interval uses.  A null end or null time matches nothing.
    """
    widths = F.array(*(F.lit(bucket_seconds * _WIDER ** i).cast("long") for i in range(_LEVELS)))
    iv = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start)))
    fitting = F.filter(widths, lambda w: w * _WIDER >= F.col(end) - F.col(start))
    iv = iv.withColumn(_W + "_r", F.coalesce(F.get(fitting, F.lit(0)), F.element_at(widths, -1)))
    used = iv.select(F.collect_set(_W + "_r")).scalar()
    iv = iv.withColumn(_B + "_r", F.explode(F.sequence(_floor_div(F.col(start), F.col(_W + "_r")),
                                                         _floor_div(F.col(end) - F.lit(1), F.col(_W + "_r")))))
    pb = points.withColumn(_W, F.explode(used)).withColumn(_B, _floor_div(F.col(at), F.col(_W)))
    cond = (_keys_equal(point_keys, interval_keys, "p", "i")
            & (F.col(f"p.{_W}") == F.col(f"i.{_W}_r")) & (F.col(f"p.{_B}") == F.col(f"i.{_B}_r"))
            & (F.col(f"i.{start}") <= F.col(f"p.{at}")) & (F.col(f"p.{at}") < F.col(f"i.{end}")))
    return pb.alias("p").join(iv.alias("i"), cond, "inner").drop(_B, _B + "_r", _W, _W + "_r")


def asof_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
              left_sec: str, right_sec: str, right_order: str, slack: int = 0,
              tolerance: int | None = None, how: str = "left",
              bucket_seconds: int = 60, ties: str = "all") -> DataFrame:
    """Each left row with the latest right row of its key where ``-slack <= left - right < tolerance``.

    Latest is by ``right_order`` (full precision), not nearest: a right row up
    to ``slack`` seconds after the left row beats an earlier exact match.
    ``tolerance=None`` looks back without limit.  With ``ties='all'`` every
    right row that shares the winning order value is returned; with
    ``ties='one'`` each left row gets exactly one winner (the greatest right
    row among those tied).  Column names of the two sides must be disjoint;
    ``how`` is 'left' or 'inner'.

    The winner is found without pairing rows: both sides are unioned, ordered by
    time inside ``(key, time bucket)`` and a running maximum carries the latest
    right row forward.  With a tolerance, right rows near a bucket's end are
    copied into the next bucket; without one, each key's earlier buckets are
    summarised to one row per bucket and carried forward the same way.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    if ties not in ("all", "one"):
        raise ValueError(f"unsupported ties {ties!r}")
    w = bucket_seconds
    if tolerance is not None:
        w = max(w, slack + tolerance)
    k = [f"__k{i}" for i in range(len(left_keys))]
    lcols = left.columns
    l_type = left.select(F.struct(*lcols)).schema[0].dataType

    r = right.where(F.col(right_sec).isNotNull() & F.col(right_order).isNotNull())
    for rk in right_keys:
        r = r.where(F.col(rk).isNotNull())
    # The carried value: the order alone (winners found again by a join), or
    # the order with its whole right row.
    if ties == "all":
        carried = F.col(right_order)
    else:
        carried = F.struct(F.col(right_order).alias("o"), F.col(right_sec).alias("s"),
                           F.struct(*right.columns).alias("r"))
    r_events = r.select(*[F.col(rk).alias(kk) for rk, kk in zip(right_keys, k)],
                        F.col(right_sec).alias("__s"), carried.alias("__o"))
    o_type = r_events.schema["__o"].dataType
    if tolerance is None:
        r_events = r_events.withColumn(_B, _floor_div(F.col("__s"), w))
    else:
        # A right row at t is a candidate for left sort positions [t, t + slack + tolerance).
        r_events = r_events.withColumn(_B, F.explode(F.sequence(
            _floor_div(F.col("__s"), w), _floor_div(F.col("__s") + F.lit(slack + tolerance - 1), w))))
    r_events = r_events.select(*k, _B, "__s", F.lit(0).alias("__tag"), "__o", F.lit(None).cast(l_type).alias("__l"))

    l_events = left.select(*[F.col(lk).alias(kk) for lk, kk in zip(left_keys, k)],
                           (F.col(left_sec) + F.lit(slack)).alias("__s"), F.struct(*lcols).alias("__l"))
    l_events = l_events.select(*k, _floor_div(F.col("__s"), w).alias(_B), "__s", F.lit(1).alias("__tag"),
                               F.lit(None).cast(o_type).alias("__o"), "__l")

    order = "__o" if ties == "all" else F.col("__o").getField("o")
    win = (Window.partitionBy(*k, _B).orderBy("__s", "__tag", order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (r_events.unionByName(l_events)
             .withColumn("__win", F.max("__o").over(win))
             .where(F.col("__tag") == 1)
             .drop("__tag", "__o"))

    if tolerance is None:
        # Latest right row of each earlier bucket of the key, carried forward.
        per_bucket = r_events.groupBy(*k, _B).agg(F.max("__o").alias("__bo"), F.lit(1).alias("__tag"))
        asks = found.where(F.col("__win").isNull()).select(*k, _B).distinct() \
            .select(*k, _B, F.lit(None).cast(o_type).alias("__bo"), F.lit(0).alias("__tag"))
        bwin = (Window.partitionBy(*k).orderBy(_B, "__tag")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        prev = (per_bucket.unionByName(asks)
                .withColumn("__prev", F.max("__bo").over(bwin))
                .where(F.col("__tag") == 0)
                .select(*k, _B, "__prev"))
        found = found.join(prev, [*k, _B], "left") \
            .withColumn("__win", F.coalesce("__win", "__prev")).drop("__prev")

    if ties == "one":
        ok = F.col("__win").isNotNull()
        if tolerance is not None:
            # The winner is the latest candidate; if it is too old, no candidate exists.
            ok = ok & (F.col("__win.s") > F.col("__s") - F.lit(slack + tolerance))
        out = found.withColumn("__win", F.when(ok, F.col("__win")))
        if how == "inner":
            out = out.where(F.col("__win").isNotNull())
        return out.select(*[F.col(f"__l.{c}").alias(c) for c in lcols],
                          *[F.col(f"__win.r.{c}").alias(c) for c in right.columns])

    picked = found.select(*k, "__s", "__l", "__win")
    r_full = r.select(*[F.col(rk).alias(kk) for rk, kk in zip(right_keys, k)],
                      F.col(right_order).alias("__win"), F.col(right_sec).alias("__ws"),
                      F.struct(*right.columns).alias("__r"))
    cond = [picked[kk] == r_full[kk] for kk in k] + [picked["__win"] == r_full["__win"]]
    if tolerance is not None:
        cond.append(r_full["__ws"] > picked["__s"] - F.lit(slack + tolerance))
    out = picked.join(r_full, cond, how)
    return out.select(*[F.col(f"__l.{c}").alias(c) for c in lcols],
                      *[F.col(f"__r.{c}").alias(c) for c in right.columns])
