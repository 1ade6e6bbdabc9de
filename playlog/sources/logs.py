"""Reading the log tables.

A log store is a folder holding one table per log, either as Parquet
(``<root>/<table>.parquet``, a file or a day-partitioned folder) or as the raw
CSV tree the platform writes (``<root>/<directory>/<yyyy-MM-dd>/*.csv``,
``;``-separated, no header).  Reports read only the columns they use, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from playlog.functions.time import raw_day
from playlog.schemas import LOG_DIRECTORIES, columns_of, schema_of

BLANKS = ("", '""')


def read_table(spark: SparkSession, root: str, table: str, day_from: str | None = None,
               day_to: str | None = None) -> DataFrame:
    """One log or configuration table from ``<root>/<table>.parquet`` with its fixed text columns.

    With a day range, a store partitioned by ``day`` (as ``convert_day_tree``
    writes it) is pruned to those partitions; an unpartitioned one is filtered
    on the written day of ``date``.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    if day_from is not None and day_to is not None:
        _days(day_from, day_to)
        if "day" in df.columns:
            df = df.where((F.col("day") >= F.lit(day_from).cast("date")) & (F.col("day") < F.lit(day_to).cast("date")))
        else:
            df = df.where(in_day_range("date", day_from, day_to))
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns_of(table)])


def read_tables(spark: SparkSession, root: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in tables}


def blank_as_null(df: DataFrame) -> DataFrame:
    """'' and the two-character text '""' become null in every column; nothing else changes."""
    return df.select(*[F.when(F.col(c).isin(*BLANKS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                       for c in df.columns])


def _days(day_from: str, day_to: str) -> list[str]:
    start, stop = dt.date.fromisoformat(day_from), dt.date.fromisoformat(day_to)
    if stop <= start:
        raise ValueError(f"empty or reversed day range [{day_from}, {day_to})")
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((stop - start).days)]


def _readable_day(date_text: str) -> Column:
    d = raw_day(date_text)
    return d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & d.try_cast("date").isNotNull()


def in_day_range(date_text: str, day_from: str, day_to: str) -> Column:
    """Rows whose written day (first ten characters, '/' read as '-') lies in ``[day_from, day_to)``."""
    d = raw_day(date_text)
    return _readable_day(date_text) & (d >= F.lit(day_from)) & (d < F.lit(day_to))


# What one partition of a day-partitioned log holds: rows may be written days after their date.
DAY_INDEX = "day date, least string, greatest string"


def _day_index(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(DAY_INDEX).parquet(f"{root.rstrip('/')}/{table}.days")
    except AnalysisException:
        return None


def written_days(date_text: str = "date") -> tuple[Column, Column]:
    """Aggregates for the index: the least and greatest readable written day."""
    day = F.when(_readable_day(date_text), raw_day(date_text))
    return F.min(day).alias("least"), F.max(day).alias("greatest")


def index_log_days(spark: SparkSession, root: str, table: str) -> None:
    """Add to the index those partitions of a day-partitioned log that it lacks. Run it after each new day."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    known = _day_index(spark, root, table)
    if known is not None:
        df = df.where(~F.col("day").isin([r["day"] for r in known.select("day").collect()]))      # one for each day
    df.groupBy(F.col("day").cast("date").alias("day")).agg(*written_days()).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/{table}.days")


def _partitions_with(spark: SparkSession, root: str, table: str, day_from: str, day_to: str) -> Column:
    """Partitions that may hold rows written for the days; those that the index lacks always may."""
    index = _day_index(spark, root, table)
    rows = [] if index is None else index.collect()
    without = [r["day"] for r in rows if r["least"] is None or r["least"] >= day_to or r["greatest"] < day_from]
    return ~F.col("day").isin(without) if without else F.lit(True)


def read_config(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A configuration table, blanks as null: ``<root>/<table>.parquet``, or with ``fmt='csv'`` the undated
    ';'-separated files of the raw tree, which have no header."""
    if fmt == "parquet":
        return blank_as_null(read_table(spark, root, table))
    if fmt != "csv":
        raise ValueError(f"unknown format {fmt!r}")
    return blank_as_null(_read_raw(spark, table, f"{root.rstrip('/')}/{LOG_DIRECTORIES[table]}"))


def _read_raw(spark: SparkSession, table: str, path: str) -> DataFrame:
    return (spark.read.schema(schema_of(table))
            .option("sep", ";").option("header", "false").option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("recursiveFileLookup", "true").csv(path))


def scan_log_days(spark: SparkSession, root: str, table: str, day_from: str, day_to: str,
                  fmt: str = "parquet") -> DataFrame:
    """One log over the half-open day range, all columns text in schema order, blanks as null.

    ``fmt='parquet'`` reads ``<root>/<table>.parquet`` and filters on the written
    day, in a day-partitioned store only within the partitions that the index of
    ``index_log_days`` leaves open; ``fmt='csv'`` reads only the day folders of the raw tree that exist.
    An empty or reversed range is an error.
    """
    days = _days(day_from, day_to)
    if fmt == "parquet":
        df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
        if "day" in df.columns:
            df = df.where(_partitions_with(spark, root, table, day_from, day_to))
        df = df.select(*[F.col(c).cast("string").alias(c) for c in columns_of(table)])
    elif fmt == "csv":
        pattern = f"{root.rstrip('/')}/{LOG_DIRECTORIES[table]}/{{{','.join(days)}}}"
        df = _read_raw(spark, table, pattern)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return blank_as_null(df.where(in_day_range("date", day_from, day_to)))
