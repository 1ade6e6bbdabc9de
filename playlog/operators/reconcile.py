"""Multiset reconciliation of two datasets with the same columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPECTED_ONLY = "expected_only"
ACTUAL_ONLY = "actual_only"


def diff_tables(expected: DataFrame, actual: DataFrame, columns: Sequence[str] | None = None,
                position_col: str | None = None) -> DataFrame:
    """Rows missing on either side, counting repeats: ``side``, the columns, and ``n``.

    Rows are compared on ``columns`` (all of ``expected``'s by default), nulls
    equal to nulls.  With ``position_col`` the position is compared too, so
    order counts.  One aggregation with partial, map-side counting: each
    distinct row is shuffled once per task, never every copy.
    """
    cols = list(columns or expected.columns)
    if position_col is not None and position_col not in cols:
        cols.append(position_col)
    e = expected.select(*cols, F.lit(1).alias("__e"), F.lit(0).alias("__a"))
    a = actual.select(*cols, F.lit(0).alias("__e"), F.lit(1).alias("__a"))
    counts = e.unionByName(a).groupBy(*cols).agg(F.sum("__e").alias("__ne"), F.sum("__a").alias("__na"))
    diff = counts.where(F.col("__ne") != F.col("__na"))
    return diff.select(
        F.when(F.col("__ne") > F.col("__na"), F.lit(EXPECTED_ONLY)).otherwise(F.lit(ACTUAL_ONLY)).alias("side"),
        *cols, F.abs(F.col("__ne") - F.col("__na")).cast("long").alias("n"))
