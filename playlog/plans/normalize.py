"""Normalisation jobs: turn a raw log into a joinable one.

Each adds columns extracted from URLs and packed client ids and keeps every
row, repeats included.  The extraction rules live in ``playlog.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions import fields as fx
from playlog.functions.errors import error_category
from playlog.functions.nulls import fill_dashboard_nulls
from playlog.functions.time import epoch_millis, epoch_seconds, floor_seconds, local_time, raw_day
from playlog.plans.bandwidth import bandwidth_request_fields
from playlog.plans.common import LogStore
from playlog.settings import DEFAULT, Settings
from playlog.sources.logs import scan_log_days


def catchup_lookups(catchup_http: DataFrame) -> DataFrame:
    """Catch-up asset lookups (GET rows) with content name, network id and card from the URL."""
    return catchup_http.where(F.col("method") == "GET").drop("ondemand_session_id").withColumns({
        "content_name": fx.lookup_content_name("url"),
        "nit": fx.lookup_nit("url"),
        "carteId": fx.lookup_card("url"),
        "content_type": F.lit("catchup"),
    })


def vod_setups(vod_setup: DataFrame) -> DataFrame:
    """VoD setups with the card from the reversed client id and the asset from the URL."""
    return vod_setup.withColumns({
        "carteId": fx.setup_card("client_id_reverse"),
        "content_name": fx.setup_content_name("url"),
        "content_type": F.lit("vod"),
    })


def player_setups(player_setup: DataFrame) -> DataFrame:
    """Player setups with the asset (and its parameters) and the card."""
    return player_setup.withColumns({
        "content_name": fx.player_content_name("url"),
        "carteId": fx.client_card("client_id"),
    })


def catchup_starts(catchup_start: DataFrame) -> DataFrame:
    """Catch-up playback starts with the card."""
    return catchup_start.withColumn("carteId", fx.client_card("client_id"))


def tuning_responses(tuning: DataFrame) -> DataFrame:
    """Tuning rows with asset or channel name and a card whose layout depends on message and URL."""
    return tuning.select(
        "date", "code_http", "cseq", "session_id", "url", "client_id", "x_srm_error_message", "error",
        "content_type",
        fx.tuning_content_name("url").alias("content_name"),
        fx.tuning_card("x_srm_error_message", "url", "client_id").alias("carteId"))


def error_categories(tuning: DataFrame) -> DataFrame:
    """Each tuning row's message with its error category."""
    return tuning.select("date", "x_srm_error_message",
                         error_category("x_srm_error_message").alias("error_category"))


def clock_alignment(tables: dict[str, tuple[DataFrame, str]], settings: Settings = DEFAULT) -> DataFrame:
    """Times of several logs on one clock: local wall time, epoch seconds and milliseconds.

    ``tables`` maps a source name to ``(log, clock)`` with clock 'utc' or 'local'.
    """
    out = None
    for name, (df, clock) in tables.items():
        lt = local_time("date", clock, settings)
        part = df.select(F.lit(name).alias("source"), F.col("date").alias("raw_date"), lt.alias("local_time"))
        part = part.withColumns({"epoch_s": epoch_seconds(F.col("local_time")),
                                 "epoch_ms": epoch_millis(F.col("local_time"))})
        out = part if out is None else out.unionByName(part)
    return out


def advert_flags(catchup_start: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Catch-up starts flagged 'true' when the content is an advert."""
    return catchup_start.select("date", "control_session", "content_name",
                                fx.advert_flag("content_name", settings.advert_marker).alias("is_pub"))


def request_dashboard_rows(rx: DataFrame) -> DataFrame:
    """Bandwidth requests made index-friendly: floored local time, no null values."""
    f = bandwidth_request_fields(rx)
    return fill_dashboard_nulls(f.select(
        floor_seconds(local_time("date", "local")).alias("date"), "bitrate", "service_group",
        "ondemand_session_id", "mode", "ip_rfgw", "port_rfgw", "rfgw_id", "bitrate_long"))


# Jobs over a log store folder.

def catchup_lookup_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return catchup_lookups(LogStore(spark, root)["catchup_http"])


def vod_setup_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return vod_setups(LogStore(spark, root)["vod_setup"])


def player_setup_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return player_setups(LogStore(spark, root)["player_setup"])


def catchup_start_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return catchup_starts(LogStore(spark, root)["catchup_start"])


def tuning_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return tuning_responses(LogStore(spark, root)["tuning"])


def error_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return error_categories(LogStore(spark, root)["tuning"])


def clock_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return clock_alignment({"tuning": (s["tuning"], "utc"), "usrm_rx": (s["usrm_rx"], "local")})


def advert_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return advert_flags(LogStore(spark, root)["catchup_start"])


def dashboard_null_fill_job(spark: SparkSession, root: str) -> DataFrame:
    return request_dashboard_rows(LogStore(spark, root)["usrm_rx"])


def log_day_scan_job(spark: SparkSession, root: str, table: str = "usrm_rx") -> DataFrame:
    """Scan a log over every day it holds: from its first written day to the day after its last."""
    import datetime as dt

    d = raw_day("date")
    bounds = (LogStore(spark, root)[table]
              .where(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & d.try_cast("date").isNotNull())
              .select(F.min(d).alias("lo"), F.max(d).alias("hi")).first())
    if bounds is None or bounds["lo"] is None:
        raise ValueError(f"{table} holds no readable day")
    day_to = (dt.date.fromisoformat(bounds["hi"]) + dt.timedelta(days=1)).isoformat()
    return scan_log_days(spark, root, table, bounds["lo"], day_to)
