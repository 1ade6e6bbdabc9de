"""Bandwidth-manager reports: refusals, outages and what they explain.

A refusal is a request (``usrm_rx``) paired with a '453 Not Enough Bandwidth'
error reply (``usrm_tx``) of the same session.  A refusal made while its
gateway was in an outage is labelled as a fault of the link between the
session and bandwidth managers rather than as congestion.  All times here are
on the local wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.fields import bitrate_value, gateway_id
from playlog.functions.nulls import fill_dashboard_nulls
from playlog.functions.time import epoch_micros, epoch_seconds, floor_seconds, local_time
from playlog.operators.outages import outage_intervals, outage_seconds
from playlog.operators.temporal import asof_join, interval_join
from playlog.plans.common import LogStore, day_store, publishable
from playlog.settings import DEFAULT, Settings

REFUSAL_STATUS = "453 Not Enough Bandwidth"
REFUSAL_CODE = "error"
OUTAGE_LABEL = "SRM Disconnected From USRM"
CONGESTION_LABEL = "Not Enough Bandwidth"


def bandwidth_request_fields(rx: DataFrame) -> DataFrame:
    """Every request with its gateway ``rfgw_id`` and numeric ``bitrate_long``; raw bitrate kept."""
    return rx.withColumns({"rfgw_id": gateway_id("service_group"), "bitrate_long": bitrate_value("bitrate")})


def bandwidth_refusals(rx: DataFrame, tx: DataFrame, mode: str = "unicast") -> DataFrame:
    """Every (request, refusal reply) pair of a session; no day filter, repeats multiply."""
    r = rx.where((F.col("mode") == mode) & F.col("ondemand_session_id").isNotNull()).select(
        F.col("date").alias("date_rx"), "ondemand_session_id", F.col("bitrate").alias("bitrate_rx"),
        "service_group", gateway_id("service_group").alias("rfgw_id"), "ip_rfgw", "port_rfgw",
        F.col("mode").alias("mode_rx"))
    x = tx.where((F.col("code") == REFUSAL_CODE) & (F.col("code_http") == REFUSAL_STATUS)
                 & F.col("ondemand_session_id").isNotNull()).select(
        F.col("ondemand_session_id").alias("x_session"), F.col("code_http").alias("code_http_tx"),
        F.col("cseq").alias("cseq_tx"))
    return r.join(x, r["ondemand_session_id"] == x["x_session"], "inner").drop("x_session")


def refusals_in_outage(refusals: DataFrame, outages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per (outage, refusal) of the same gateway with ``sec(down) <= sec(request) < sec(up)``."""
    q = (refusals.where(F.col("rfgw_id").isNotNull() & (F.col("rfgw_id") != ""))
         .select("ondemand_session_id", "rfgw_id", epoch_seconds(local_time("date_rx", "local")).alias("at_s")))
    o = outage_seconds(outages).select(F.col("rfgw_id").alias("o_rfgw_id"), "date_down", "date_up",
                                       "down_s", "up_s")
    return interval_join(q, o, ["rfgw_id"], ["o_rfgw_id"], "at_s", "down_s", "up_s",
                         bucket_seconds=settings.bucket_seconds) \
        .select("date_down", "date_up", "ondemand_session_id")


def requests_during_outages(rx: DataFrame, outages: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every request, of any mode, that arrived while its gateway was in an outage."""
    q = (rx.select("date", "mode", "ondemand_session_id", gateway_id("service_group").alias("rfgw_id"))
         .where(F.col("rfgw_id").isNotNull() & (F.col("rfgw_id") != ""))
         .withColumn("at_s", epoch_seconds(local_time("date", "local"))))
    o = outage_seconds(outages).select(F.col("rfgw_id").alias("o_rfgw_id"), "date_down", "date_up",
                                       "down_s", "up_s")
    return interval_join(q, o, ["rfgw_id"], ["o_rfgw_id"], "at_s", "down_s", "up_s",
                         bucket_seconds=settings.bucket_seconds) \
        .select("date", "mode", "ondemand_session_id", "rfgw_id", "date_down", "date_up")


def bandwidth_error_report(rx: DataFrame, tx: DataFrame, snmp: DataFrame | None, settings: Settings = DEFAULT,
                           outages: DataFrame | None = None) -> DataFrame:
    """Label every unicast refusal as congestion or as a gateway outage.

    A refusal gets one row per outage that covered any refusal of its session
    (so a session's n refusals with m such matches give n x m rows), or one row
    with no outage.  Null text becomes 'null' for the search index.  ``outages`` takes the place of
    the intervals paired from ``snmp``.
    """
    refusals = bandwidth_refusals(rx, tx, "unicast")
    hits = refusals_in_outage(refusals, outage_intervals(snmp) if outages is None else outages, settings) \
        .select(F.col("ondemand_session_id").alias("hit_session"), "date_down", "date_up")
    joined = refusals.join(hits, refusals["ondemand_session_id"] == hits["hit_session"], "left")
    report = joined.select(
        floor_seconds(local_time("date_rx", "local")).alias("date"),
        "bitrate_rx", "service_group", "ip_rfgw", "port_rfgw", "rfgw_id",
        F.col("code_http_tx").alias("code_http"),
        floor_seconds(F.col("date_down")).alias("date_down"),
        floor_seconds(F.col("date_up")).alias("date_up"),
        "ondemand_session_id",
        F.when(F.col("hit_session").isNotNull(), F.lit(OUTAGE_LABEL))
         .otherwise(F.lit(CONGESTION_LABEL)).alias("bw_real_error"))
    return fill_dashboard_nulls(report)


def reply_request_asof(rx: DataFrame, tx: DataFrame, slack: int = 1, tolerance: int = 10,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Each reply with the latest request of its session in ``-slack <= sec(reply) - sec(request) < tolerance``."""
    x = tx.select(F.col("date").alias("reply_date"), F.col("ondemand_session_id").alias("reply_session"),
                  F.col("code").alias("reply_code"))
    x = x.withColumn("reply_s", epoch_seconds(local_time("reply_date", "local")))
    lt = local_time("date", "local")
    r = rx.select(F.col("date").alias("request_date"), F.col("ondemand_session_id").alias("request_session"),
                  F.col("mode").alias("request_mode"), F.col("cseq").alias("request_cseq"),
                  epoch_seconds(lt).alias("request_s"), epoch_micros(lt).alias("request_us"))
    out = asof_join(x, r, ["reply_session"], ["request_session"], "reply_s", "request_s", "request_us",
                    slack=slack, tolerance=tolerance, how="left", bucket_seconds=settings.bucket_seconds)
    return out.select("reply_date", F.col("reply_session").alias("ondemand_session_id"), "reply_code",
                      "request_date", "request_mode", "request_cseq")


# Jobs over a log store folder.

def bandwidth_request_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return bandwidth_request_fields(LogStore(spark, root)["usrm_rx"])


def bandwidth_refusals_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return bandwidth_refusals(s["usrm_rx"], s["usrm_tx"])


def outage_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return outage_intervals(LogStore(spark, root)["gateway_snmp"])


def refusals_in_outage_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return refusals_in_outage(bandwidth_refusals(s["usrm_rx"], s["usrm_tx"]), outage_intervals(s["gateway_snmp"]))


def requests_during_outages_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return requests_during_outages(s["usrm_rx"], outage_intervals(s["gateway_snmp"]))


@publishable("bandwidth_error_report")
def bandwidth_error_report_job(spark: SparkSession, root: str, anchor: str | None = None,
                               outages: DataFrame | None = None) -> DataFrame:
    """The report of all days, or of the refusals on ``anchor`` from the requests and replies of the days around it.

    An outage may have begun long before its refusals. Pass the stored ``incremental.OutageTable(...).table()``,
    which holds them all, open ones too; otherwise all traps are read and paired again.
    """
    s = day_store(spark, root, anchor, 1)
    traps = LogStore(spark, root)["gateway_snmp"] if outages is None else None
    report = bandwidth_error_report(s["usrm_rx"], s["usrm_tx"], traps, outages=outages)
    return report if anchor is None else report.where(F.to_date("date") == F.lit(anchor).cast("date"))


def reply_request_asof_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return reply_request_asof(s["usrm_rx"], s["usrm_tx"])
