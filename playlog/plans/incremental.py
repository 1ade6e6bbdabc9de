"""Restartable day-by-day jobs: report backfill and the outage table upsert.

Both keep their progress in tables under a folder the caller owns, so a stop
after any day and a restart give the same final rows as one uninterrupted run.
Each day is one distributed job; the loop over days only orchestrates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from playlog.functions.time import local_time, parse_log_time, raw_day
from playlog.operators.outages import ALARM, outage_intervals
from playlog.plans.bandwidth import bandwidth_error_report
from playlog.plans.common import LogStore
from playlog.plans.ondemand import first_setups
from playlog.session import fresh_folder
from playlog.sources.versions import Versions

BACKFILL_COLUMNS = ["day", "date", "rfgw_id", "ondemand_session_id", "date_down", "date_up", "bw_real_error"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def bandwidth_errors_for_day(rx: DataFrame, tx: DataFrame, snmp: DataFrame, day: str) -> DataFrame:
    """The bandwidth error report for refusals requested on ``day``, from logs of the day and its neighbours."""
    d = dt.date.fromisoformat(day)
    window = [(d + dt.timedelta(days=k)).isoformat() for k in (-1, 0, 1)]

    def near(df: DataFrame) -> DataFrame:
        return df.where(raw_day("date").isin(*window))

    report = bandwidth_error_report(near(rx), near(tx), near(snmp))
    return report.where(F.to_date("date") == F.lit(day).cast("date")).select(
        F.lit(day).alias("day"), *BACKFILL_COLUMNS[1:])


def backfill_bandwidth_errors(spark: SparkSession, store_root: str, out_root: str, days: list[str],
                              again: bool = False) -> DataFrame:
    """Rebuild the bandwidth error report day by day into ``<out_root>/report``, one folder per day.

    Each day reads the logs of the day and its neighbours only. Completed days are recorded in
    ``<out_root>/progress``; a restart skips them, unless ``again`` is set because their logs have changed.
    A day's folder is replaced whole, also by no rows, so a re-run neither doubles a day nor leaves old rows.
    """
    progress_path = f"{out_root.rstrip('/')}/progress"
    report_path = f"{out_root.rstrip('/')}/report"
    done_df = None if again else _read_or_none(spark, progress_path)
    done = {r["day"] for r in done_df.select("day").distinct().collect()} if done_df is not None else set()
    for day in days:
        if day in done:
            continue
        d = dt.date.fromisoformat(day)
        s = LogStore(spark, store_root, (d - dt.timedelta(days=1)).isoformat(), (d + dt.timedelta(days=2)).isoformat())
        rows = bandwidth_errors_for_day(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"], day).drop("day")
        rows.write.mode("overwrite").parquet(f"{report_path}/day={day}")
        spark.createDataFrame([(day,)], "day string").write.mode("append").parquet(progress_path)
    out = _read_or_none(spark, report_path)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(
            BACKFILL_COLUMNS, ["string", "timestamp_ntz", "string", "string", "timestamp_ntz", "timestamp_ntz",
                               "string"])))
    return out.select(F.col("day").cast("string").alias("day"), *BACKFILL_COLUMNS[1:])


def first_setups_until(spark: SparkSession, store_root: str, out_root: str, day: str) -> DataFrame:
    """``ondemand.first_setups`` of the setup log up to and including ``day``, kept under ``out_root``.

    A run reads the setups since the last day before it that was kept, which is one day for a daily job, and
    merges them into that day's table. A day that was kept already is only read. Failures of a day need no
    later setups; give ``day`` the job's look-ahead if setups may be written late.
    """
    kept = Versions(spark, out_root)
    current = kept.current()
    if day not in current:
        before = max((d for d in current if d < day), default=None)
        after = lambda d: (dt.date.fromisoformat(d) + dt.timedelta(days=1)).isoformat()
        new = first_setups(LogStore(spark, store_root, after(before) if before else "1970-01-01", after(day))["vod_setup"])
        if before:
            new = new.union(spark.read.schema(new.schema).parquet(current[before])).groupBy("s_content_name", "s_carteId").agg(
                F.min("s_first").alias("s_first"))
        current = {day: kept.put(day, lambda folder: new.write.parquet(folder))}
    return spark.read.parquet(current[day])


def log_days(df: DataFrame) -> list[str]:
    """The calendar days on which a log has rows with a readable time."""
    day = F.to_date(parse_log_time("date")).alias("day")
    days = df.select(day).where("day BETWEEN DATE'1900-01-01' AND DATE'9998-12-31'").distinct().collect()
    return sorted(r["day"].isoformat() for r in days)


def daily_report_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every day of the request log into a fresh folder and return the result."""
    out = fresh_folder(spark, "bandwidth-backfill")
    days = log_days(LogStore(spark, root)["usrm_rx"])
    return backfill_bandwidth_errors(spark, root, out, days)


def _moment(ts: str, state: Column) -> Column:
    """Position of a trap in its gateway's order."""
    return F.struct(F.col(ts).alias("ts"), state.alias("state"))


class OutageTable:
    """An outage table kept up to date one day of traps at a time, at the cost of that day.

    Any trap but an alarm ends a run of alarms, so a day's traps can only change the pairs between the
    gateway's last such trap before them and its first one after them. A small summary of each gateway
    and day finds these two; only the traps between them are read and paired again. An open alarm
    waits among the stored traps until the day with its clearing trap comes.

    ``<root>/commits`` lists which folder holds each day's traps, summary and outages. A day's new folders
    take effect together, once its commit is written; after a stop before that, run the day again.
    """

    SCHEMAS = {"traps": "date string, object string, state string",
               "summary": "object string, day string, first struct<ts:timestamp_ntz,state:string>, last struct<ts:timestamp_ntz,"
                          "state:string>, first_reset struct<ts:timestamp_ntz,state:string>, last_reset struct<ts:timestamp_ntz,state:string>",
               "outages": "rfgw_id string, date_down timestamp_ntz, date_up timestamp_ntz"}
    COMMIT = "version long, kind string, day string, path string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _live(self) -> tuple[int, dict[str, dict[str, str]]]:
        """Last version, and by kind the current folder of each day."""
        live: dict[str, dict[str, str]] = {kind: {} for kind in self.SCHEMAS}
        commits = _read_or_none(self.spark, f"{self.root}/commits")
        rows = [] if commits is None else sorted(commits.collect(), key=lambda r: r["version"])      # a few per day
        for r in rows:
            live[r["kind"]][r["day"]] = r["path"]
        return (rows[-1]["version"] if rows else 0), live

    def _read(self, kind: str, paths: Iterable[str | None]) -> DataFrame:
        paths = [p for p in paths if p]
        schema = self.SCHEMAS[kind]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self) -> DataFrame:
        return self._read("outages", self._live()[1]["outages"].values())

    def process_day(self, snmp: DataFrame, day: str) -> None:
        """Take in the traps of ``day``, in place of those it had before."""
        version, live = self._live()
        folder = f"{self.root}/{uuid.uuid4().hex[:12]}"
        new = {kind: f"{folder}/{kind}" for kind in self.SCHEMAS}
        snmp.where(raw_day("date") == day).select("date", "object", "state").write.parquet(new["traps"])
        at, reset = _moment("ts", F.col("state")), F.col("state") != ALARM
        timed = lambda traps: traps.withColumn("ts", local_time("date", "local")).where(
            "object IS NOT NULL AND state IS NOT NULL AND ts IS NOT NULL")
        timed(self._read("traps", [new["traps"]])).groupBy("object").agg(
            F.lit(day).alias("day"), F.min(at).alias("first"), F.max(at).alias("last"),
            F.min(F.when(reset, at)).alias("first_reset"), F.max(F.when(reset, at)).alias("last_reset")).write.parquet(new["summary"])

        # The stretch of each gateway that the day's old and new traps can change.
        changed = self._read("summary", [new["summary"], live["summary"].get(day)]).groupBy("object").agg(
            F.min("first").alias("lo"), F.max("last").alias("hi"))
        others = self._read("summary", [p for d, p in live["summary"].items() if d != day])
        near = changed.join(others, "object", "left")
        stretch = near.groupBy("object").agg(
            F.max(F.when(F.col("last_reset") < F.col("lo"), F.col("last_reset"))).alias("after"),
            F.min(F.when(F.col("first_reset") > F.col("hi"), F.col("first_reset"))).alias("until"))
        stretch.write.parquet(f"{folder}/stretch")
        stretch = self.spark.read.schema(stretch.schema).parquet(f"{folder}/stretch")
        inside = lambda t: (F.col("after").isNull() | (t > F.col("after"))) & (F.col("until").isNull() | (t <= F.col("until")))
        touched = others.join(stretch, "object").where(
            (F.col("after").isNull() | (F.col("last") > F.col("after"))) & (F.col("until").isNull() | (F.col("first") <= F.col("until"))))
        days = {r["day"] for r in touched.select("day").distinct().collect()} | {day}

        traps = self._read("traps", [new["traps"], *(live["traps"].get(d) for d in days - {day})])
        again = timed(traps).join(stretch, "object").where(inside(at)).select("date", "object", "state")
        down = _moment("date_down", F.lit(ALARM))
        kept = self._read("outages", [live["outages"].get(d) for d in days]).join(
            stretch.withColumnRenamed("object", "rfgw_id").where("rfgw_id IS NOT NULL").withColumn("hit", F.lit(True)), "rfgw_id", "left") \
            .where(F.col("hit").isNull() | ~inside(down)).select("rfgw_id", "date_down", "date_up")
        rows = kept.unionByName(outage_intervals(again)).withColumn("day", F.date_format("date_down", "yyyy-MM-dd"))
        rows.write.partitionBy("day").parquet(new["outages"])
        filled = {r["day"] for r in self.spark.read.schema(self.SCHEMAS["outages"] + ", day string").parquet(new["outages"])
                  .select("day").distinct().collect()}
        commit = [(version + 1, kind, day, new[kind]) for kind in ("traps", "summary")]
        commit += [(version + 1, "outages", d, f"{new['outages']}/day={d}" if d in filled else None) for d in sorted(days | filled)]
        self.spark.createDataFrame(commit, self.COMMIT).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")


def outage_interval_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Process every day of the trap log, newest first and the newest again, and return the table."""
    snmp = LogStore(spark, root)["gateway_snmp"]
    days = sorted((r["d"] for r in snmp.where("date IS NOT NULL").select(raw_day("date").alias("d")).distinct().collect()), reverse=True)
    table = OutageTable(spark, fresh_folder(spark, "outage-table"))
    for day in days + days[:1]:
        table.process_day(snmp, day)
    return table.table()
