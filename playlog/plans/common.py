"""Helpers shared by the report plans: anchor days and log stores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import wall_day
from playlog.sources.logs import read_table
from playlog.sources.sinks import publish_report


def first_day(*tables: DataFrame) -> Column:
    """Earliest written day over the given logs, as a lazy scalar subquery.

    Reports run on one anchor day; when none is given they take the first day
    of the loaded logs, as a daily batch over ``[day, day + look-ahead)`` does.
    """
    days = None
    for t in tables:
        d = t.select(wall_day("date").alias("d"))
        days = d if days is None else days.unionByName(d)
    return days.select(F.min("d")).scalar()


def anchor_value(anchor: str | Column | None, *tables: DataFrame) -> Column:
    if anchor is None:
        return first_day(*tables)
    if isinstance(anchor, str):
        return F.lit(anchor).cast("date")
    return anchor


class EachDay:
    """Anchor every driving row on its own day, so one plan reports many days at once.

    ``days`` limits the report to those days (``yyyy-MM-dd``); None keeps all.
    Outputs gain a ``day`` column.
    """

    def __init__(self, days: list[str] | None = None):
        self.days = days


def on_day(df: DataFrame, anchor: "Column | EachDay") -> DataFrame:
    """Rows whose parsed, unshifted time falls on the anchor day (or on one of the days)."""
    if isinstance(anchor, EachDay):
        d = wall_day("date")
        return df.where(d.isin(*[F.lit(x).cast("date") for x in anchor.days]) if anchor.days else d.isNotNull())
    return df.where(wall_day("date") == anchor)


class LogStore:
    """Lazily read tables of one log store folder, optionally only the days in ``[day_from, day_to)``.

    A daily report over a day-partitioned store passes its anchor day and a
    look-ahead (``[D, D + 2)`` lets sessions end after midnight), so only those
    partitions are read.
    """

    def __init__(self, spark: SparkSession, root: str, day_from: str | None = None, day_to: str | None = None):
        self.spark = spark
        self.root = root
        self.day_from, self.day_to = day_from, day_to
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.root, table, self.day_from, self.day_to)
        return self._cache[table]


def day_store(spark: SparkSession, root: str, anchor: str | None, look_ahead_days: int | None) -> LogStore:
    """The log store; with an anchor and a look-ahead, only from the day before the anchor, whose last
    rows match those just after midnight, to ``look_ahead_days`` after it."""
    if anchor is None or look_ahead_days is None:
        return LogStore(spark, root)
    day = dt.date.fromisoformat(anchor)
    return LogStore(spark, root, (day - dt.timedelta(days=1)).isoformat(),
                    (day + dt.timedelta(days=look_ahead_days + 1)).isoformat())


def publishable(index: str, csv: bool = False) -> Callable:
    """Give a report job the option ``publish_to``: a folder where it publishes the report for its dashboard.

    The report goes to ``index`` under its anchor day, or under ``all`` without one. The job then returns
    the published rows. A repeated run replaces them.
    """
    def wrap(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, root: str, *args, publish_to: str | None = None, **options) -> DataFrame:
            report = job(spark, root, *args, **options)
            if publish_to is None:
                return report
            anchor = args[0] if args else options.get("anchor")
            folder = publish_report(report, publish_to, index, anchor or "all", csv)
            return spark.read.schema(report.schema).parquet(f"{folder}/rows")
        return run
    return wrap
