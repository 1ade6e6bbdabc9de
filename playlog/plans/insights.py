"""Learning from the logs: failure message templates and next-day gateway demand.

Both are aggregations over the whole logs with partial (map-side) combining;
nothing is collected to the driver and no model library is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.errors import OTHER, error_category
from playlog.functions.fields import gateway_id
from playlog.functions.time import epoch_seconds, from_epoch_seconds, parse_log_time
from playlog.operators.outages import outage_intervals, outage_seconds
from playlog.operators.sweep import running_totals
from playlog.operators.temporal import interval_join
from playlog.plans.bandwidth import bandwidth_refusals
from playlog.plans.capacity import reservation_deltas, reservation_lifetimes
from playlog.plans.common import LogStore
from playlog.settings import DEFAULT, Settings

# Variable parts of a failure message, replaced in this order by a placeholder.
TEMPLATE_MASKS: tuple[tuple[str, str], ...] = (
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>"),
    (r"\b[0-9]{1,3}(\.[0-9]{1,3}){3}(:[0-9]+)?\b", "<ip>"),
    (r"[a-z]+://\S+", "<url>"),
    (r"'[^']*'|\"[^\"]*\"", "<quoted>"),
    (r"\b(?=[0-9a-fA-F]*[0-9])(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{8,}\b", "<hex>"),
    (r"\b[A-Za-z]*[0-9][A-Za-z0-9._-]*\b", "<id>"),
    (r"\s+", " "),
)


def message_template(message: Column) -> Column:
    """A message with its variable parts masked and its whitespace (line breaks included) collapsed."""
    out = message
    for pattern, token in TEMPLATE_MASKS:
        out = F.regexp_replace(out, pattern, token)
    return F.trim(out)


def learned_templates(masked: DataFrame, variety: int = 8) -> DataFrame:
    """Distinct ``masked`` messages with their ``template``, in which variable words are ``<word>``.

    A word is variable if at least ``variety`` different words stand in its place, between the same
    neighbours, in messages of as many words. The data decide, so names without digits are found too.
    """
    words = masked.select("masked").distinct().withColumn("words", F.split("masked", " "))
    near = lambda i, by: F.coalesce(F.get("words", i + by), F.lit(""))
    slots = words.select("masked", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"), "words").select(
        "masked", "n", "at", "word", near(F.col("at"), -1).alias("before"), near(F.col("at"), 1).alias("after"))
    place = ["n", "at", "before", "after"]
    open_ = slots.select(*place, "word").distinct().groupBy(*place).agg(F.count("*").alias("variety")).where(
        F.col("variety") >= variety)
    part = F.struct("at", F.when(F.col("variety").isNull(), F.col("word")).otherwise("<word>").alias("word"))
    return slots.join(open_, place, "left").groupBy("masked").agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        "masked", F.array_join("parts.word", " ").alias("template"))


def failure_message_templates(tuning: DataFrame, min_failures: int = 1, variety: int = 8) -> DataFrame:
    """Templates of the failure messages that no fixed rule recognises.

    Numbers, addresses and quoted parts are masked first; other variable words are learned from the
    messages. One row per template with the number of failures, distinct messages and cards, the first
    and last time seen, the statuses involved and one example message; frequent templates are
    candidates for new error categories.
    """
    t = tuning.where((F.lower(F.col("error")) == "true") & F.col("x_srm_error_message").isNotNull())
    t = t.where(error_category("x_srm_error_message") == OTHER)
    t = t.select(message_template(F.col("x_srm_error_message")).alias("masked"), "x_srm_error_message",
                 "code_http", "client_id", parse_log_time("date").alias("t"))
    agg = t.join(learned_templates(t, variety), "masked").groupBy("template").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("x_srm_error_message").alias("messages"),
        F.countDistinct("client_id").alias("clients"), F.min("t").alias("first_seen"), F.max("t").alias("last_seen"),
        F.sort_array(F.collect_set("code_http")).alias("statuses"), F.min("x_srm_error_message").alias("example"))
    return agg.where(F.col("failures") >= min_failures).select(
        "template", "failures", "messages", "clients", "first_seen", "last_seen",
        F.concat_ws("|", "statuses").alias("statuses"), "example")


HOUR_US = 3_600_000_000


def _hour(seconds: Column) -> Column:
    return from_epoch_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def hourly_peaks(rx: DataFrame, tx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per gateway and local hour: peak reservations and peak reserved bitrate at any instant of the hour.
    Only hours in which some request came have rows."""
    res = reservation_lifetimes(rx, tx).where(F.col("rfgw_id").isNotNull())
    deltas = reservation_deltas(res, "rfgw_id")
    s = epoch_seconds(parse_log_time("date"))
    hours = rx.where(s.isNotNull()).select(F.collect_set(s - F.pmod(s, F.lit(3600)))).scalar()
    first = res.groupBy("rfgw_id").agg(F.min(epoch_seconds(F.col("start"))).alias("first_s"))
    hour_starts = first.withColumn("h_s", F.explode(hours)).where("h_s > first_s - 3600").select(
        "rfgw_id", (F.col("h_s") * F.lit(1_000_000)).alias("t_us"))
    queries = deltas.select("rfgw_id", "t_us").unionByName(hour_starts).distinct()
    levels = running_totals(deltas, queries, ["rfgw_id"], "t_us", ["active", "in_use_bps"], settings.bucket_seconds)
    hour = (F.col("t_us") - F.pmod(F.col("t_us"), F.lit(HOUR_US))) / F.lit(1_000_000)
    return levels.groupBy("rfgw_id", from_epoch_seconds(hour.cast("long")).alias("hour")).agg(
        F.max("active").alias("peak_active"), F.max("in_use_bps").alias("peak_bps"))


def hourly_refusals(rx: DataFrame, tx: DataFrame, snmp: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per gateway and local hour: unicast requests and refusals, both without those made while the
    gateway was in an outage, as an outage says nothing about demand."""
    asked = rx.where(F.col("mode") == "unicast").select(
        gateway_id("service_group").alias("rfgw_id"), epoch_seconds(parse_log_time("date")).alias("at_s"),
        F.lit(1).alias("requests"), F.lit(0).alias("refusals"))
    refused = bandwidth_refusals(rx, tx).select(
        "rfgw_id", epoch_seconds(parse_log_time("date_rx")).alias("at_s"), F.lit(0).alias("requests"), F.lit(1).alias("refusals"))
    seconds = asked.unionByName(refused).where("rfgw_id IS NOT NULL AND at_s IS NOT NULL").groupBy("rfgw_id", "at_s").agg(
        F.sum("requests").alias("requests"), F.sum("refusals").alias("refusals"))
    down = outage_seconds(outage_intervals(snmp)).select(F.col("rfgw_id").alias("gateway"), "down_s", "up_s")
    out = interval_join(seconds, down, ["rfgw_id"], ["gateway"], "at_s", "down_s", "up_s").select("rfgw_id", "at_s").distinct()
    return seconds.join(out, ["rfgw_id", "at_s"], "left_anti").groupBy("rfgw_id", _hour(F.col("at_s")).alias("hour")).agg(
        F.sum("requests").alias("requests"), F.sum("refusals").alias("refusals"))


DECAYS = (0.25, 0.5, 0.75, 1.0)


def gateway_demand_forecast(rx: DataFrame, tx: DataFrame, snmp: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Next-day hourly forecast per gateway of peak reserved bitrate, peak reservations and refusal risk.

    An hour's forecast is the mean of the same hour of earlier days, each weighted by ``decay ** age``.
    Each gateway's ``decay`` is the one that would have forecast its last day best from the days before;
    ``held_out_error`` is the error of that trial as a share of the day's actual bitrate, null if there
    is nothing to compare. Refusal risk is the weighted refusals per request outside outages, with one
    pseudo refusal in two pseudo requests so that quiet hours are not certain.
    """
    peaks = hourly_peaks(rx, tx, settings)
    counts = hourly_refusals(rx, tx, snmp, settings)
    t = parse_log_time("date")
    last_day = rx.where(t.isNotNull()).select(F.max(F.to_date(t))).scalar()
    numbers = ["peak_bps", "peak_active", "requests", "refusals"]
    hist = peaks.join(counts, ["rfgw_id", "hour"], "full").select(
        "rfgw_id", F.hour("hour").alias("hour"), F.datediff(last_day, F.to_date("hour")).alias("age"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers))

    # For each candidate decay the weighted sums over all days, and over all but the last one.
    tried = hist.withColumn("decay", F.explode(F.array(*map(F.lit, DECAYS)))).withColumn("w", F.pow("decay", F.col("age")))
    earlier = F.when(F.col("age") > 0, F.col("w"))
    sums = tried.groupBy("rfgw_id", "hour", "decay").agg(
        F.sum("w").alias("w"), *(F.sum(F.col("w") * F.col(c)).alias(c) for c in numbers), F.count("*").alias("history_days"),
        (F.sum(earlier * F.col("peak_bps")) / F.sum(earlier)).alias("trial"),
        F.max(F.when(F.col("age") == 0, F.col("peak_bps"))).alias("actual"))
    missed = F.when(F.col("actual").isNotNull(), F.abs(F.col("trial") - F.col("actual")))
    trial = Window.partitionBy("rfgw_id", "decay")       # 24 hours
    error = F.try_divide(F.sum("missed").over(trial), F.sum(F.when(F.col("missed").isNotNull(), F.col("actual"))).over(trial))
    rated = sums.withColumn("missed", missed).withColumn("held_out_error", error)
    order = F.struct(F.col("held_out_error").isNull().alias("unknown"), "held_out_error", F.abs(F.col("decay") - 0.5).alias("far"), "decay")
    best = F.min(order).over(Window.partitionBy("rfgw_id"))
    return rated.withColumn("best", best).where("decay = best.decay").select(
        "rfgw_id", F.date_add(last_day, 1).alias("forecast_day"), "hour",
        (F.col("peak_bps") / F.col("w")).alias("expected_peak_bps"),
        (F.col("peak_active") / F.col("w")).alias("expected_peak_active"),
        ((F.col("refusals") + 1.0) / (F.col("requests") + 2.0)).alias("refusal_risk"), "history_days", "decay", "held_out_error")


def failure_message_templates_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_message_templates(LogStore(spark, root)["tuning"])


def gateway_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return gateway_demand_forecast(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"])
