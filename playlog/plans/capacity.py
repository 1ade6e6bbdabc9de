"""Capacity reports over bandwidth reservations.

A reservation is a session that asked for bandwidth (unicast or multicast)
and got a 'reservation' reply.  It is active from its first request until its
first teardown request (open-ended without one).  From reservations come
lifetimes, bandwidth in use per service group, the load a refused request
met, and daily peaks per gateway.  All times are local wall time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.fields import bitrate_value, gateway_id
from playlog.functions.time import epoch_micros, epoch_seconds, from_epoch_seconds, parse_log_time
from playlog.operators.outages import outage_episodes, outage_intervals
from playlog.operators.sweep import running_totals
from playlog.operators.temporal import interval_join
from playlog.plans.bandwidth import bandwidth_refusals
from playlog.plans.common import LogStore
from playlog.settings import DEFAULT, Settings

WINDOW_MINUTES = 5


def reservation_lifetimes(rx: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per granted reservation: first request, first teardown after it, duration, bitrate and gateway."""
    t = parse_log_time("date")
    req = rx.where(F.col("mode").isin("unicast", "multicast") & F.col("ondemand_session_id").isNotNull()
                   & t.isNotNull()).select(
        "ondemand_session_id", t.alias("t"), "mode", "service_group", bitrate_value("bitrate").alias("bitrate_long"))
    # Earliest request; ties go to the least service group, then the greatest bitrate.
    first = req.groupBy("ondemand_session_id").agg(F.min(F.struct(
        "t", F.col("service_group").isNull().alias("sg_null"), "service_group",
        (-F.col("bitrate_long")).alias("neg_bitrate"), "mode")).alias("f"))
    granted = tx.where((F.col("code") == "reservation") & F.col("ondemand_session_id").isNotNull()) \
        .select(F.col("ondemand_session_id").alias("g_session")).distinct()
    res = first.join(granted, first["ondemand_session_id"] == granted["g_session"], "left_semi").select(
        "ondemand_session_id", F.col("f.mode").alias("mode"), F.col("f.service_group").alias("service_group"),
        (-F.col("f.neg_bitrate")).alias("bitrate_long"), F.col("f.t").alias("start"))
    downs = rx.where((F.col("mode") == "teardown") & F.col("ondemand_session_id").isNotNull() & t.isNotNull()) \
        .select(F.col("ondemand_session_id").alias("d_session"), t.alias("d"))
    ends = res.select("ondemand_session_id", "start").join(
        downs, (F.col("ondemand_session_id") == F.col("d_session")) & (F.col("d") >= F.col("start")), "inner") \
        .groupBy(F.col("ondemand_session_id").alias("e_session")).agg(F.min("d").alias("end"))
    out = res.join(ends, res["ondemand_session_id"] == ends["e_session"], "left")
    return out.select("ondemand_session_id", "mode", "service_group", gateway_id("service_group").alias("rfgw_id"),
                      "bitrate_long", "start", "end",
                      (epoch_seconds(F.col("end")) - epoch_seconds(F.col("start"))).alias("duration_s"))


def reservation_deltas(reservations: DataFrame, key: str) -> DataFrame:
    """+1/+bitrate at each start and -1/-bitrate at each end, per ``key``."""
    starts = reservations.select(key, epoch_micros(F.col("start")).alias("t_us"), F.lit(1).cast("long").alias("active"),
                                 F.col("bitrate_long").alias("in_use_bps"))
    ends = reservations.where(F.col("end").isNotNull()).select(
        key, epoch_micros(F.col("end")).alias("t_us"), F.lit(-1).cast("long").alias("active"),
        (-F.col("bitrate_long")).alias("in_use_bps"))
    return starts.unionByName(ends)


def service_group_bandwidth_in_use(rx: DataFrame, tx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Reservations active per service group at the end of every minute in which the group saw a request.

    ``minute`` is the start of the minute with activity; ``active`` and
    ``in_use_bps`` are measured at the start of the following minute.
    """
    res = reservation_lifetimes(rx, tx).where(F.col("service_group").isNotNull())
    t = parse_log_time("date")
    sec = epoch_seconds(t)
    minutes = rx.where(F.col("service_group").isNotNull() & t.isNotNull()).select(
        "service_group", (sec - F.pmod(sec, F.lit(60))).alias("minute_s")).distinct()
    # Each minute is measured at its end, the start of the next minute.
    queries = minutes.select("service_group", from_epoch_seconds(F.col("minute_s")).alias("minute"),
                             ((F.col("minute_s") + F.lit(60)) * F.lit(1_000_000)).alias("t_us"))
    out = running_totals(reservation_deltas(res, "service_group"), queries, ["service_group"], "t_us",
                         ["active", "in_use_bps"], settings.bucket_seconds)
    return out.select("service_group", "minute", "active", "in_use_bps")


def refusal_congestion_check(rx: DataFrame, tx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """For each refusal: reservations its service group already had active then, and their bandwidth."""
    res = reservation_lifetimes(rx, tx)
    refusals = bandwidth_refusals(rx, tx, "unicast").select(
        "date_rx", "ondemand_session_id", "service_group", bitrate_value("bitrate_rx").alias("requested_bps"),
        parse_log_time("date_rx").alias("t"))
    refusals = refusals.withColumn("t_us", epoch_micros(F.col("t")))
    loads = running_totals(reservation_deltas(res.where(F.col("service_group").isNotNull()), "service_group"),
                           refusals, ["service_group"], "t_us", ["active", "in_use_bps"], settings.bucket_seconds)
    # The refused session's own reservation, if active then on the same group, does not count.
    own = res.select(F.col("ondemand_session_id").alias("o_session"), F.col("service_group").alias("o_group"),
                     F.col("start").alias("o_start"), F.col("end").alias("o_end"), F.col("bitrate_long").alias("o_bps"))
    j = loads.join(own, (loads["ondemand_session_id"] == own["o_session"]) & (loads["service_group"] == own["o_group"])
                   & (own["o_start"] <= loads["t"]) & (own["o_end"].isNull() | (loads["t"] < own["o_end"])), "left")
    self_count = F.when(F.col("o_session").isNotNull(), 1).otherwise(0)
    valid = F.col("service_group").isNotNull() & F.col("t").isNotNull()
    return j.select("date_rx", "ondemand_session_id", "service_group", "requested_bps",
                    F.when(valid, F.col("active") - self_count).otherwise(0).cast("long").alias("active"),
                    F.when(valid, F.col("in_use_bps") - F.coalesce(F.when(F.col("o_session").isNotNull(),
                                                                          F.col("o_bps")), F.lit(0)))
                    .otherwise(0).cast("long").alias("in_use_bps"))


def peak_concurrency_per_gateway(rx: DataFrame, tx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily peak of simultaneous reservations and of reserved bitrate per gateway.

    The level only changes at starts and ends, so a day's peak is the greatest
    level just after one of its event instants, or the level carried in at
    midnight.  Only local days on which some request came have rows.
    """
    res = reservation_lifetimes(rx, tx).where(F.col("rfgw_id").isNotNull())
    deltas = reservation_deltas(res, "rfgw_id")
    instants = deltas.select("rfgw_id", "t_us").distinct()
    t = parse_log_time("date")
    days = rx.where(t.isNotNull()).select(F.collect_set(F.to_date(t))).scalar()      # calendar days, so few
    gateways = res.groupBy("rfgw_id").agg(F.min(F.to_date("start")).alias("first_day"))
    midnights = gateways.withColumn("day", F.explode(days)).where("day >= first_day").select(
        "rfgw_id", epoch_micros(F.col("day").cast("timestamp_ntz")).alias("t_us"))
    queries = instants.unionByName(midnights).distinct()
    levels = running_totals(deltas, queries, ["rfgw_id"], "t_us", ["active", "in_use_bps"], settings.bucket_seconds)
    whole_s = ((F.col("t_us") - F.pmod(F.col("t_us"), F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    levels = levels.withColumn("day", F.to_date(from_epoch_seconds(whole_s)))
    peaks = levels.groupBy("rfgw_id", "day").agg(F.max("active").alias("peak_active"),
                                                 F.max("in_use_bps").alias("peak_bps"))
    return peaks.where(F.col("peak_active") >= 1).select("rfgw_id", "day", "peak_active", "peak_bps")


def refusal_rate_windows(rx: DataFrame, tx: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Unicast requests and refusals per gateway in tumbling windows of local wall time."""
    t = parse_log_time("date")
    width = f"{minutes} minutes"
    reqs = rx.where((F.col("mode") == "unicast") & t.isNotNull()).select(
        gateway_id("service_group").alias("rfgw_id"), F.window(t, width).start.alias("window_start"),
        F.lit(1).alias("req"), F.lit(0).alias("ref"))
    refs = bandwidth_refusals(rx, tx, "unicast").select(
        "rfgw_id", parse_log_time("date_rx").alias("t")).where(F.col("t").isNotNull()).select(
        "rfgw_id", F.window("t", width).start.alias("window_start"), F.lit(0).alias("req"), F.lit(1).alias("ref"))
    rows = reqs.unionByName(refs).where(F.col("rfgw_id").isNotNull())
    return rows.groupBy("rfgw_id", F.col("window_start").cast("timestamp_ntz").alias("window_start")).agg(
        F.sum("req").cast("long").alias("requests"), F.sum("ref").cast("long").alias("refusals"))


def outage_impact_report(rx: DataFrame, tx: DataFrame, snmp: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What each gateway outage harmed: reservations active when it began and their bandwidth, how many of
    those were cut off before it ended, and the sessions refused meanwhile."""
    episodes = outage_episodes(outage_intervals(snmp)).select("rfgw_id", "start", "end")
    res = reservation_lifetimes(rx, tx).where(F.col("rfgw_id").isNotNull())
    loads = running_totals(reservation_deltas(res, "rfgw_id"), episodes.withColumn("t_us", epoch_micros(F.col("start"))),
                           ["rfgw_id"], "t_us", ["active", "in_use_bps"], settings.bucket_seconds)
    spans = episodes.select(F.col("rfgw_id").alias("gateway"), F.col("start").alias("began"), F.col("end").alias("over"),
                            epoch_seconds(F.col("start")).alias("from_s"), (epoch_seconds(F.col("end")) + 1).alias("to_s"))

    def during(points: DataFrame) -> DataFrame:
        """Points (rfgw_id, t) with the outage that they fall into, at full precision."""
        near = interval_join(points.withColumn("t_s", epoch_seconds(F.col("t"))), spans, ["rfgw_id"], ["gateway"],
                             "t_s", "from_s", "to_s")
        return near.where("began <= t AND t < over")

    cut = during(res.select("rfgw_id", F.col("start").alias("reserved"), F.col("end").alias("t"))).where(
        "reserved <= began AND began < t").groupBy("gateway", "began").agg(F.count("*").alias("cut_off"))
    refusals = bandwidth_refusals(rx, tx, "unicast").select("rfgw_id", "ondemand_session_id", parse_log_time("date_rx").alias("t"))
    refused = during(refusals).groupBy("gateway", "began").agg(
        F.countDistinct("ondemand_session_id").alias("refused_sessions"))
    out = loads
    for harm in (cut, refused):
        harm = harm.withColumnsRenamed({"gateway": "rfgw_id", "began": "start"})
        out = out.join(harm, ["rfgw_id", "start"], "left")
    return out.select("rfgw_id", "start", "end", F.col("active").alias("active_at_start"),
                      F.col("in_use_bps").alias("bps_at_start"), F.coalesce("cut_off", F.lit(0)).alias("cut_off"),
                      F.coalesce("refused_sessions", F.lit(0)).alias("refused_sessions"))


# Jobs over a log store folder.

def reservation_lifetimes_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return reservation_lifetimes(s["usrm_rx"], s["usrm_tx"])


def service_group_bandwidth_in_use_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return service_group_bandwidth_in_use(s["usrm_rx"], s["usrm_tx"])


def refusal_congestion_check_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return refusal_congestion_check(s["usrm_rx"], s["usrm_tx"])


def peak_concurrency_per_gateway_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return peak_concurrency_per_gateway(s["usrm_rx"], s["usrm_tx"])


def outage_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return outage_episodes(outage_intervals(LogStore(spark, root)["gateway_snmp"]))


def refusal_rate_windows_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return refusal_rate_windows(s["usrm_rx"], s["usrm_tx"])


def outage_impact_report_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return outage_impact_report(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"])
