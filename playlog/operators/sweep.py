"""Running totals of time-stamped deltas, read at query instants.

"How many reservations were active at t" is the sum of +1/-1 deltas with time
<= t.  A window over each key would sort a hot key (one service group can hold
a large share of all requests) in one task, so the sum is taken in two levels:
a running sum inside ``(key, time bucket)``, plus the total of the key's
earlier buckets, carried forward over one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _floor_div(x, w: int):
    return ((x - F.pmod(x, F.lit(w))) / F.lit(w)).cast("long")


def running_totals(events: DataFrame, queries: DataFrame, keys: Sequence[str], time_us: str,
                   values: Sequence[str], bucket_seconds: int = 60) -> DataFrame:
    """Each query row with, per value column, the sum over events of its key with time <= its time.

    ``events`` has ``keys``, ``time_us`` (epoch microseconds) and the value
    columns; ``queries`` has ``keys``, ``time_us`` and any payload.  Events or
    queries with null keys or times contribute or receive nothing (sums 0).
    """
    w_us = bucket_seconds * 1_000_000
    qcols = queries.columns
    e = events.where(F.col(time_us).isNotNull())
    for k in keys:
        e = e.where(F.col(k).isNotNull())
    e = e.select(*keys, F.col(time_us).alias("__t"), *[F.col(v).cast("long").alias(v) for v in values])
    e = e.withColumn(_B, _floor_div(F.col("__t"), w_us))

    q_type = queries.select(F.struct(*qcols)).schema[0].dataType
    ev = e.select(*keys, _B, "__t", F.lit(0).alias("__tag"), *values, F.lit(None).cast(q_type).alias("__q"))
    qs = queries.select(*keys, F.col(time_us).alias("__t"), F.struct(*qcols).alias("__q")).select(
        *keys, _floor_div(F.col("__t"), w_us).alias(_B), "__t", F.lit(1).alias("__tag"),
        *[F.lit(0).cast("long").alias(v) for v in values], "__q")

    win = (Window.partitionBy(*keys, _B).orderBy("__t", "__tag")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = ev.unionByName(qs).select(*keys, _B, "__tag", "__q",
                                      *[F.sum(v).over(win).alias(v) for v in values]).where(F.col("__tag") == 1)

    totals = e.groupBy(*keys, _B).agg(*[F.sum(v).alias(v) for v in values]).withColumn("__tag", F.lit(1))
    asks = inner.where(F.col(_B).isNotNull()).select(*keys, _B).distinct().select(
        *keys, _B, *[F.lit(0).cast("long").alias(v) for v in values], F.lit(0).alias("__tag"))
    bwin = (Window.partitionBy(*keys).orderBy(_B, "__tag")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = totals.unionByName(asks).select(
        *keys, _B, "__tag", *[F.sum(v).over(bwin).alias(f"__prev_{v}") for v in values]).where(F.col("__tag") == 0) \
        .drop("__tag")
    out = inner.join(carried, [*keys, _B], "left")
    return out.select(*[F.col(f"__q.{c}").alias(c) for c in qcols],
                      *[(F.coalesce(F.col(v), F.lit(0)) + F.coalesce(F.col(f"__prev_{v}"), F.lit(0)))
                        .cast("long").alias(v) for v in values])
