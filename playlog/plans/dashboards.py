"""Daily dashboard aggregates and latency/duration distributions.

All are aggregations with partial (map-side) combining; distinct counts and
quantiles use Spark's sketches or two-level aggregation, never a collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.errors import error_category
from playlog.functions.fields import gateway_id
from playlog.functions.time import epoch_millis, epoch_seconds, local_day, local_time, parse_log_time, to_local
from playlog.operators.temporal import band_join
from playlog.plans.common import LogStore
from playlog.plans.normalize import catchup_starts, player_setups, tuning_responses, vod_setups
from playlog.plans.ondemand import utc_sec
from playlog.settings import DEFAULT, Settings

# Rank error allowed for approximate quantiles: 1/accuracy of the rank.
QUANTILE_ACCURACY = 10_000
# Distinct-card sketches have 2 to this power registers, for a standard error of about 0.4 %.
SKETCH_BITS = 16


def error_category_daily_counts(tuning: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Tuning failures per local day, content type, status and error category, with distinct cards."""
    t = tuning_responses(tuning).where((F.col("error") == "true") & parse_log_time("date").isNotNull())
    t = t.select(local_day("date", "utc", settings).alias("day"), "content_type", "code_http",
                 error_category("x_srm_error_message").alias("error_category"), "carteId")
    return t.groupBy("day", "content_type", "code_http", "error_category").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("carteId").alias("cards"))


def catchup_funnel_daily(catchup_http: DataFrame, catchup_start: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per local day: lookups, failed lookups, session requests, failed requests, starts and torn-down sessions."""
    code = F.col("code_http")
    bad = code.isNotNull() & (code != "") & (code != "200 OK")
    m = F.col("method")
    h = catchup_http.select(
        local_day("date", "utc", settings).alias("day"),
        (m == "GET").cast("int").alias("lookup"), ((m == "GET") & bad).cast("int").alias("lookup_failure"),
        (m == "POST").cast("int").alias("request"), ((m == "POST") & bad).cast("int").alias("request_failure"),
        F.lit(0).alias("start"), F.when(m == "DELETE", F.col("ondemand_session_id")).alias("teardown"))
    s = catchup_start.select(local_day("date", "utc", settings).alias("day"), F.lit(0).alias("lookup"),
                             F.lit(0).alias("lookup_failure"), F.lit(0).alias("request"),
                             F.lit(0).alias("request_failure"), F.lit(1).alias("start"),
                             F.lit(None).cast("string").alias("teardown"))
    rows = h.unionByName(s).where(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.coalesce(F.sum("lookup"), F.lit(0)).cast("long").alias("lookups"),
        F.coalesce(F.sum("lookup_failure"), F.lit(0)).cast("long").alias("lookup_failures"),
        F.coalesce(F.sum("request"), F.lit(0)).cast("long").alias("requests"),
        F.coalesce(F.sum("request_failure"), F.lit(0)).cast("long").alias("request_failures"),
        F.sum("start").cast("long").alias("starts"),
        F.countDistinct("teardown").alias("teardown_sessions"))


def top_assets_daily(player_setup: DataFrame, top: int = 10, settings: Settings = DEFAULT) -> DataFrame:
    """The most played VoD assets per local day by player setups, adverts excluded."""
    p = player_setups(player_setup).where(
        parse_log_time("date").isNotNull() & F.col("content_name").isNotNull()
        & ~F.col("content_name").contains(settings.advert_marker))
    counts = p.groupBy(local_day("date", "utc", settings).alias("day"), "content_name").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("carteId").alias("cards"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("plays"), F.asc("content_name")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "day", "rank", "content_name", "plays", "cards")


def distinct_cards_daily(vod_setup: DataFrame, catchup_start: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Estimated distinct subscriber cards per local day that started a VoD or catch-up play."""
    cards = vod_setups(vod_setup).select("date", "carteId").unionByName(
        catchup_starts(catchup_start).select("date", "carteId"))
    cards = cards.select(local_day("date", "utc", settings).alias("day"), "carteId").where(
        F.col("day").isNotNull() & F.col("carteId").isNotNull() & (F.col("carteId") != ""))
    return cards.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("carteId", SKETCH_BITS)).cast("double").alias("cards_estimate"))


def session_duration_quantiles(vod_start: DataFrame, session_end: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate quartiles and 99th percentile of VoD viewing time per local day of the start."""
    starts = vod_start.where(F.col("session_id").isNotNull()).select(
        "session_id", parse_log_time("date").alias("t")).where(F.col("t").isNotNull()) \
        .groupBy("session_id").agg(F.min("t").alias("start"))
    ends = session_end.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("e_session"), parse_log_time("date").alias("e")).where(F.col("e").isNotNull())
    j = starts.join(ends, (starts["session_id"] == ends["e_session"]) & (ends["e"] >= starts["start"]), "inner")
    sess = j.groupBy("session_id", "start").agg(F.min("e").alias("end"))
    d = sess.select(F.to_date(to_local(F.col("start"), "utc", settings)).alias("day"),
                    (epoch_seconds(F.col("end")) - epoch_seconds(F.col("start"))).alias("duration_s"))
    q = F.percentile_approx("duration_s", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "day", "n", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p25_s", "p50_s", "p75_s", "p99_s"])])


def reply_latency_quantiles(rx: DataFrame, tx: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate median, 95th and 99th percentile of reply latency per gateway and local day."""
    lt = local_time("date", "local")
    r = rx.where(F.col("mode").isin("unicast", "multicast") & F.col("ondemand_session_id").isNotNull()
                 & F.col("cseq").isNotNull()).select(
        F.col("ondemand_session_id").alias("r_session"), F.col("cseq").alias("r_cseq"),
        gateway_id("service_group").alias("rfgw_id"), F.to_date(lt).alias("day"), epoch_millis(lt).alias("r_ms"))
    x = tx.where(F.col("ondemand_session_id").isNotNull() & F.col("cseq").isNotNull()).select(
        F.col("ondemand_session_id").alias("x_session"), F.col("cseq").alias("x_cseq"),
        epoch_millis(local_time("date", "local")).alias("x_ms"))
    pairs = band_join(x, r.where(F.col("r_ms").isNotNull()), ["x_session", "x_cseq"], ["r_session", "r_cseq"],
                      "x_ms", "r_ms", 0, 10_000)
    lat = pairs.select("rfgw_id", "day", (F.col("x_ms") - F.col("r_ms")).alias("latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return lat.groupBy("rfgw_id", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "rfgw_id", "day", "n", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def setup_player_pairs(vod_setup: DataFrame, player_setup: DataFrame, lower: int = 0, upper: int = 60,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Every VoD setup with every player of the same asset and card starting within a minute after it."""
    s = vod_setups(vod_setup).where(F.col("content_name").isNotNull() & F.col("carteId").isNotNull()).select(
        F.col("date").alias("setup_date"), F.col("content_name").alias("s_content"), F.col("carteId").alias("s_card"),
        utc_sec("date").alias("s_s"))
    p = player_setups(player_setup).where(F.col("content_name").isNotNull() & F.col("carteId").isNotNull()).select(
        F.col("date").alias("player_date"), "content_name", "carteId", utc_sec("date").alias("p_s"))
    pairs = band_join(p, s, ["content_name", "carteId"], ["s_content", "s_card"], "p_s", "s_s", lower, upper)
    return pairs.select("setup_date", "player_date", "content_name", "carteId",
                        (F.col("p_s") - F.col("s_s")).alias("gap_s"))


# Jobs over a log store folder.

def error_category_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return error_category_daily_counts(LogStore(spark, root)["tuning"])


def catchup_funnel_daily_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return catchup_funnel_daily(s["catchup_http"], s["catchup_start"])


def top_assets_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return top_assets_daily(LogStore(spark, root)["player_setup"])


def distinct_cards_daily_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return distinct_cards_daily(s["vod_setup"], s["catchup_start"])


def session_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return session_duration_quantiles(s["vod_start"], s["session_end"])


def reply_latency_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return reply_latency_quantiles(s["usrm_rx"], s["usrm_tx"])


def setup_player_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return setup_player_pairs(s["vod_setup"], s["player_setup"])
