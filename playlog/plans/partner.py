"""Partner request latency: how fast, and with what result, a partner's requests were answered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.errors import error_category
from playlog.functions.nulls import fill_dashboard_nulls
from playlog.functions.time import epoch_micros, epoch_millis, epoch_seconds, floor_seconds, local_time
from playlog.operators.temporal import asof_join
from playlog.plans.common import LogStore, anchor_value, on_day, publishable
from playlog.settings import DEFAULT, Settings

# A request may be stamped up to this many seconds after its response (clock skew).
RESPONSE_SLACK_S = 1


def partner_latency_report(partner_setup: DataFrame, partner_response: DataFrame, anchor: Column,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Each distinct anchor-day response with, per request content type, the latest request of its cseq.

    The request may be at most one second after the response (whole seconds);
    ``time_response`` is the millisecond gap in seconds and can be negative.
    """
    req = on_day(partner_setup, anchor).where(F.col("cseq").isNotNull())
    resp = on_day(partner_response, anchor).where(F.col("cseq").isNotNull()).select(
        F.col("date").alias("resp_date"), F.col("cseq").alias("resp_cseq"), "code_http",
        "x_srm_error_message").distinct()
    # Requests without a content type are a kind of their own.
    req = req.withColumn("kind_key", F.coalesce(F.concat(F.lit("="), F.col("content_type")), F.lit("-")))
    kinds = req.select(F.col("cseq").alias("k_cseq"), F.col("content_type").alias("k_type"),
                       F.col("kind_key").alias("k_key")).distinct()
    left = resp.join(kinds, resp["resp_cseq"] == kinds["k_cseq"], "inner").drop("k_cseq").withColumn(
        "resp_s", epoch_seconds(local_time("resp_date", "local")))
    lt = local_time("date", "local")
    right = req.select(F.col("date").alias("req_date"), F.col("cseq").alias("req_cseq"),
                       F.col("kind_key").alias("req_key"), epoch_seconds(lt).alias("req_s"),
                       epoch_micros(lt).alias("req_us"))
    m = asof_join(left, right, ["resp_cseq", "k_key"], ["req_cseq", "req_key"], "resp_s", "req_s", "req_us",
                  slack=RESPONSE_SLACK_S, tolerance=None, how="inner", bucket_seconds=settings.bucket_seconds,
                  ties="one")
    gap = (epoch_millis(local_time("resp_date", "local")) - epoch_millis(local_time("req_date", "local"))) / 1000.0
    report = m.select(floor_seconds(local_time("req_date", "utc", settings)).alias("date"),
                      F.col("resp_cseq").alias("cseq"), F.col("k_type").alias("content_type"), "code_http",
                      "x_srm_error_message", gap.cast("double").alias("time_response"),
                      error_category("x_srm_error_message").alias("error_category"))
    return fill_dashboard_nulls(report)


@publishable("partner_latency_report", csv=True)
def partner_latency_report_job(spark: SparkSession, root: str, anchor: str | None = None) -> DataFrame:
    """The report of the anchor day, of which both requests and responses are taken."""
    day = None if anchor is None else (dt.date.fromisoformat(anchor) + dt.timedelta(days=1)).isoformat()
    log = LogStore(spark, root, anchor, day)["partner_log"]
    return partner_latency_report(log.where("kind = 'setup'"), log.where("kind = 'response'"), anchor_value(anchor, log))
