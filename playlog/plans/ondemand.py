"""On-demand (VoD and catch-up) session facts and the daily dashboard built from them.

The logs share no single session key: a VoD play is stitched together from the
streaming server's player setup (matched to the VoD setup by asset, card and
time, and to the bandwidth reservation by RF address and time), the session
manager's session id (by RTSP sequence number and time) and the session's
tuning, start and end rows.  A catch-up play hangs off its bandwidth grant.
Failures come from catch-up HTTP errors and tuning errors.

Every report row has the 19 session-fact columns of ``SESSION_FACT``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import fields as fx
from playlog.functions.errors import error_category
from playlog.functions.nulls import fill_dashboard_nulls
from playlog.functions.time import (epoch_micros, epoch_seconds, floor_seconds, format_seconds, local_time,
                                    wall_day)
from playlog.operators.spread import hot_values, spread_join
from playlog.operators.temporal import asof_join, band_join
from playlog.plans.common import EachDay, LogStore, anchor_value, day_store, on_day, publishable
from playlog.plans.normalize import catchup_lookups, catchup_starts, player_setups, tuning_responses, vod_setups
from playlog.settings import DEFAULT, Settings
from playlog.sources.sinks import publish_report

OK_STATUS = "200 OK"

# Columns of a session fact, in report order, with their types.
SESSION_FACT: list[tuple[str, T.DataType]] = [
    ("date", T.TimestampNTZType()), ("date_start_video", T.StringType()), ("content_type", T.StringType()),
    ("content_name", T.StringType()), ("is_pub", T.StringType()), ("streamer", T.StringType()),
    ("bitrate_rx", T.LongType()), ("rfgw_id", T.StringType()), ("service_group", T.StringType()),
    ("port_rfgw", T.StringType()), ("ip_rfgw", T.StringType()), ("client_id", T.StringType()),
    ("carteId", T.StringType()), ("date_end", T.StringType()), ("sessionId", T.StringType()),
    ("mode_rx", T.StringType()), ("code_http", T.StringType()), ("x_srm_error_message", T.StringType()),
    ("ondemand_session_id", T.StringType()),
]

# The all-text fact of the all-days reports: no is_pub and no rfgw_id.
RAW_FACT = [c for c, _ in SESSION_FACT if c not in ("is_pub", "rfgw_id")]


def pad(df: DataFrame, layout: list[tuple[str, T.DataType]]) -> DataFrame:
    """Select ``layout`` columns in order; those missing from ``df`` become typed nulls."""
    have = set(df.columns)
    return df.select(*[(F.col(c).cast(t) if c in have else F.lit(None).cast(t)).alias(c) for c, t in layout])


def pad_text(df: DataFrame, columns: list[str]) -> DataFrame:
    return pad(df, [(c, T.StringType()) for c in columns])


def _day(anchor, raw_date: str) -> list[Column]:
    """The report day of a driving row, when every row is anchored on its own day."""
    return [wall_day(raw_date).alias("day")] if isinstance(anchor, EachDay) else []


def _layout(anchor) -> list[tuple[str, T.DataType]]:
    return SESSION_FACT + ([("day", T.DateType())] if isinstance(anchor, EachDay) else [])


def utc_sec(col: str) -> Column:
    """Floored epoch second of a UTC log time, without changing clock."""
    return epoch_seconds(local_time(col, "local"))


def local_text(col: str, clock: str = "utc", settings: Settings = DEFAULT) -> Column:
    """Local wall time as ``yyyy-MM-dd HH:mm:ss`` text."""
    return format_seconds(local_time(col, clock, settings))


def failed(status: str = "code_http") -> Column:
    c = F.col(status)
    return c.isNotNull() & (c != "") & (c != OK_STATUS)


# Grants and their reservations.

def reservation_chain(grants: DataFrame, rx: DataFrame, tx: DataFrame) -> DataFrame:
    """Grants left-joined to their requests with a bitrate, and those to their successful replies.

    Keeps every request column (``r_*``), grant column (``g_*``) and the reply's
    RF address; repeats and reply fan-out multiply rows.
    """
    g = grants.select(*[F.col(c).alias(f"g_{c}") for c in ("date", "code_http", "ondemand_session_id")])
    r = rx.where(F.col("bitrate").isNotNull() & F.col("ondemand_session_id").isNotNull()).select(
        *[F.col(c).alias(f"r_{c}") for c in ("date", "bitrate", "service_group", "ondemand_session_id",
                                             "mode", "ip_rfgw", "port_rfgw")])
    x = tx.where(F.col("code").isNotNull() & ~F.col("code").isin("teardown_or_ok", "error")
                 & F.col("ondemand_session_id").isNotNull()).select(
        F.col("ondemand_session_id").alias("x_session"), F.col("date").alias("x_date"),
        F.col("ip_rfgw").alias("x_ip_rfgw"), F.col("port_rfgw").alias("x_port_rfgw"))
    chain = g.join(r, g["g_ondemand_session_id"] == r["r_ondemand_session_id"], "left")
    return chain.join(x, chain["r_ondemand_session_id"] == x["x_session"], "left").drop("x_session")


def granted_reservations_from_chain(chain: DataFrame) -> DataFrame:
    return chain.select(
        F.col("r_date").alias("date_rx"), F.col("g_date").alias("date_2v"),
        F.col("g_ondemand_session_id").alias("ondemand_session_id_2v"), F.col("g_code_http").alias("code_http_2v"),
        F.col("r_bitrate").alias("bitrate_rx"), fx.gateway_id("r_service_group").alias("rfgw_id"),
        F.col("r_service_group").alias("service_group_rx"), F.col("x_ip_rfgw").alias("ip_rfgw_tx"),
        F.col("x_port_rfgw").alias("port_rfgw_tx"), F.col("r_mode").alias("mode_rx"))


def granted_reservations(grants: DataFrame, rx: DataFrame, tx: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Grants of the anchor day (all days for None) with request bitrate, gateway and reserved RF address."""
    g = grants if anchor is None else on_day(grants, anchor)
    return granted_reservations_from_chain(reservation_chain(g, rx, tx))


# Aggregations over session-manager logs.

def tuning_spans(tuning: DataFrame) -> DataFrame:
    """First and last raw tuning time per (session, transport stream, service, content type)."""
    return tuning.groupBy("session_id", "tsid", "svcid", "content_type").agg(
        F.min("date").alias("date_min_4v"), F.max("date").alias("date_max_4v")).select(
        F.col("session_id").alias("sessionId_4v"), F.col("tsid").alias("tsid_4v"), F.col("svcid").alias("svcid_4v"),
        F.col("content_type").alias("content_type_4v"), "date_min_4v", "date_max_4v")


def first_catchup_end(catchup_http: DataFrame) -> DataFrame:
    """Earliest raw teardown (DELETE) time per catch-up session."""
    return catchup_http.where(F.col("method") == "DELETE").groupBy("ondemand_session_id").agg(
        F.min("date").alias("date_end")).withColumn("content_type", F.lit("catchup"))


def join_fanout_audit(grants: DataFrame, rx: DataFrame, tx: DataFrame) -> DataFrame:
    """Rows each grant turns into after joining its requests and replies, largest first."""
    chain = reservation_chain(grants, rx, tx)
    return chain.groupBy(F.col("g_ondemand_session_id").alias("ondemand_session_id_2v")).agg(
        F.count("g_ondemand_session_id").alias("number")).orderBy(F.desc("number"))


def session_join_fanout(assigned: DataFrame, tuning: DataFrame, vod_start: DataFrame,
                        session_end: DataFrame) -> DataFrame:
    """Rows that each assigned session turns into after joining its tuning spans, then its starts, then its ends.

    The joins multiply, so the product of the counts tells the rows without making them.
    """
    def per_session(df: DataFrame, name: str, key: str = "session_id") -> DataFrame:
        return df.groupBy(F.col(key).alias("session_id")).agg(F.count("*").alias(name))

    out = per_session(assigned, "n")
    parts = {"tuning": per_session(tuning_spans(tuning), "tuning", "sessionId_4v"),
             "start": per_session(vod_start, "start"), "end": per_session(session_end, "end")}
    number, chains = F.when(F.col("session_id").isNull(), 0).otherwise(F.col("n")), []
    for chain, counts in parts.items():
        out = out.join(counts, "session_id", "left")
        number = number * F.coalesce(F.col(chain), F.lit(1))
        chains.append(F.struct(F.lit(chain).alias("chain"), number.alias("number")))
    return (out.select("session_id", F.explode(F.array(*chains)).alias("c")).select("c.chain", "session_id", "c.number")
            .orderBy("chain", F.desc("number")))


# Player matching.

def players_of(player_setup: DataFrame, anchor: Column | None) -> DataFrame:
    p = player_setups(player_setup)
    return p if anchor is None else on_day(p, anchor)


def player_setup_match(player_setup: DataFrame, vod_setup: DataFrame, anchor: Column | None,
                       band: tuple[int, int] | None = DEFAULT.setup_band,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Each player with the latest VoD setup of its asset and card in the band (unbounded when None).

    One row per distinct (client_id, streamer, cseq, content_name, carteId,
    player date) of matched players; ``date_1vus`` is the latest setup's text.
    """
    p = players_of(player_setup, anchor).select(
        F.col("date").alias("date_3aus"), "cseq", "client_id", "streamer",
        F.col("content_name").alias("p_content_name"), F.col("carteId").alias("p_carteId"),
        utc_sec("date").alias("p_s"))
    s = vod_setups(vod_setup).select(
        F.col("date").alias("s_date"), F.col("content_name").alias("s_content_name"),
        F.col("carteId").alias("s_carteId"), utc_sec("date").alias("s_s"),
        epoch_micros(local_time("date", "local")).alias("s_us"))
    if band is None:
        slack, tolerance = 0, None
    else:
        slack, tolerance = -band[0], band[1]
    # The greatest tied setup wins, which is the one the grouping below keeps.
    m = asof_join(p, s, ["p_content_name", "p_carteId"], ["s_content_name", "s_carteId"], "p_s", "s_s", "s_us",
                  slack=slack, tolerance=tolerance, how="inner", bucket_seconds=settings.bucket_seconds,
                  ties="one")
    return m.groupBy("client_id", "streamer", "cseq", "p_content_name", "p_carteId", "date_3aus").agg(
        F.max(F.struct("s_us", "s_date")).getField("s_date").alias("date_1vus")).select(
        "date_1vus", F.lit("vod").alias("content_type"), "date_3aus", "cseq", "client_id", "streamer",
        F.col("p_content_name").alias("content_name"), F.col("p_carteId").alias("carteId"))


_RESERVATION_FIELDS = ["bitrate_rx", "rfgw_id", "service_group_rx", "mode_rx"]


def player_reservation_match(player_setup: DataFrame, reservations: DataFrame, anchor: Column | None,
                             band: tuple[int, int] | None = DEFAULT.reservation_band,
                             settings: Settings = DEFAULT) -> DataFrame:
    """Each player with the reservations on its RF address made just before it.

    One row per distinct player and reservation fields, with the latest
    request time ``date_common``.  ``band=None`` accepts every earlier
    reservation however early; each distinct reservation then counts from
    its first request, so players meet one summary row per reservation, not
    every request, and ``date_common`` is left null.
    """
    p = players_of(player_setup, anchor).select(
        F.col("date").alias("date_3aus"), "client_id", "cseq", F.col("ip_rfgw").alias("p_ip"),
        F.col("port_rfgw").alias("p_port"), "content_name",
        epoch_seconds(local_time("date", "utc", settings)).alias("p_s"))
    lt = local_time("date_rx", "local")
    r = reservations.where(F.col("ip_rfgw_tx").isNotNull() & F.col("port_rfgw_tx").isNotNull()).select(
        F.col("ip_rfgw_tx").alias("r_ip"), F.col("port_rfgw_tx").alias("r_port"), "date_rx", "date_2v",
        *_RESERVATION_FIELDS,
        epoch_seconds(lt).alias("r_s"), epoch_micros(lt).alias("r_us")).where(F.col("r_s").isNotNull())
    keys = ["date_3aus", "client_id", "cseq", "content_name", "p_ip", "p_port", *_RESERVATION_FIELDS]
    pk, rk = ["p_ip", "p_port"], ["r_ip", "r_port"]
    if isinstance(anchor, EachDay):
        # A player's reservation comes from a grant of the player's own day.
        p = p.withColumn("p_day", wall_day("date_3aus"))
        r = r.withColumn("r_day", wall_day(F.col("date_2v")))
        pk, rk = pk + ["p_day"], rk + ["r_day"]
    if band is not None:
        pairs = band_join(p, r, pk, rk, "p_s", "r_s", band[0], band[1])
        out = pairs.groupBy(*keys).agg(F.max(F.struct("r_us", "date_rx")).getField("date_rx").alias("date_common"))
    else:
        # Every earlier reservation matches, so only each distinct reservation's
        # first request time decides whether a player sees it.
        first = r.groupBy(*rk, *_RESERVATION_FIELDS).agg(F.min("r_s").alias("first_s"))
        cond = first["first_s"] <= p["p_s"]
        for a, b in zip(pk, rk):
            cond = cond & (p[a] == first[b])
        joined = p.join(first, cond, "inner")
        out = joined.select(*keys).distinct().withColumn("date_common", F.lit(None).cast("string"))
    return out.select("date_common", "date_3aus", "client_id", "cseq", F.col("p_ip").alias("ip_rfgw"),
                      F.col("p_port").alias("port_rfgw"), "content_name", *_RESERVATION_FIELDS)


# Session facts.

def _session_steps(logs: dict[str, DataFrame]) -> DataFrame:
    """Session assignments with their ends and how many tuning spans and starts each session has.

    The report repeats a session's row once per tuning span and once per start;
    only those counts matter, so they are aggregated before any join and
    applied at the end, in the task, instead of joining every span and start row.
    """
    a = logs["session_assign"].where(F.col("cseq").isNotNull()).select(
        F.col("cseq").alias("a_cseq"), F.col("session_id").alias("a_session_id"),
        F.col("client_id").alias("a_client_id"), utc_sec("date").alias("a_s"))
    spans = tuning_spans(logs["tuning"]).groupBy(F.col("sessionId_4v").alias("t_session")).agg(
        F.count(F.lit(1)).alias("n_spans"))
    starts = logs["vod_start"].groupBy(F.col("session_id").alias("v_session")).agg(F.count(F.lit(1)).alias("n_starts"))
    ends = logs["session_end"].select(F.col("session_id").alias("e_session"), F.col("date").alias("e_date"))
    a = a.join(spans, a["a_session_id"] == spans["t_session"], "left") \
        .join(starts, a["a_session_id"] == starts["v_session"], "left") \
        .join(ends, a["a_session_id"] == ends["e_session"], "left")
    repeat = F.coalesce(F.col("n_spans"), F.lit(1)) * F.coalesce(F.col("n_starts"), F.lit(1))
    return a.select("a_cseq", "a_session_id", "a_client_id", "a_s", "e_date", repeat.alias("a_repeat"))


def _vod_chain(logs: dict[str, DataFrame], anchor: Column | None, bounded: bool, settings: Settings,
               player_fields: dict[str, Column] | None = None,
               session_fields: dict[str, Column] | None = None) -> DataFrame:
    """Players with their setup match and reservation match, then every session assignment of their cseq.

    Both matches are inner joins on player columns, so they filter players
    before the assignment join, whose fan-out over repeated sequence numbers
    is the report's own multiplicity; nothing is shuffled after it.  The given
    fields are computed once for each player and each assignment, not for each pair.
    """
    p = players_of(logs["player_setup"], anchor).select(
        F.col("date").alias("p_date"), F.col("cseq").alias("p_cseq"), F.col("client_id").alias("p_client_id"),
        F.col("ip_rfgw").alias("p_ip"), F.col("port_rfgw").alias("p_port"), F.col("streamer").alias("p_streamer"),
        F.col("content_name").alias("p_content_name"), F.col("carteId").alias("p_carteId"),
        utc_sec("date").alias("p_s"))
    setup_band = settings.setup_band if bounded else None
    res_band = settings.reservation_band if bounded else None
    m = player_setup_match(logs["player_setup"], logs["vod_setup"], anchor, setup_band, settings).select(
        F.col("date_1vus").alias("m_date"), F.col("content_type").alias("m_content_type"),
        F.col("content_name").alias("m_content_name"), F.col("client_id").alias("m_client_id"),
        F.col("cseq").alias("m_cseq"), F.col("date_3aus").alias("m_date_3aus"))
    reservations = granted_reservations(logs["resource_grant"], logs["usrm_rx"], logs["usrm_tx"], anchor)
    r = player_reservation_match(logs["player_setup"], reservations, anchor, res_band, settings).select(
        F.col("ip_rfgw").alias("rm_ip"), F.col("port_rfgw").alias("rm_port"), F.col("date_3aus").alias("rm_date_3aus"),
        F.col("bitrate_rx").alias("rm_bitrate"), F.col("rfgw_id").alias("rm_rfgw_id"),
        F.col("service_group_rx").alias("rm_service_group"), F.col("mode_rx").alias("rm_mode"))
    p = p.join(m, (p["p_content_name"] == m["m_content_name"]) & (p["p_client_id"] == m["m_client_id"])
               & (p["p_cseq"] == m["m_cseq"]) & (p["p_date"] == m["m_date_3aus"]), "inner")
    p = p.join(r, (p["p_ip"] == r["rm_ip"]) & (p["p_port"] == r["rm_port"]) & (p["p_date"] == r["rm_date_3aus"]),
               "inner").withColumns(player_fields or {})
    a = _session_steps(logs).withColumns(session_fields or {})
    if bounded:
        lo, hi = settings.assign_band
        chain = band_join(p, a, ["p_cseq"], ["a_cseq"], "p_s", "a_s", lo, hi, how="left")
    else:
        hot = hot_values(logs["player_setup"], logs["session_assign"], "cseq", settings.pairs_per_task)
        chain = spread_join(p, a, "p_cseq", "a_cseq", hot)
    return chain.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("a_repeat"), F.lit(1))))) \
        .drop("__copy")


def vod_sessions(logs: dict[str, DataFrame], anchor: Column, settings: Settings = DEFAULT) -> DataFrame:
    """Successful VoD plays of the anchor day as session facts."""
    player = {"date": floor_seconds(local_time("m_date", "utc", settings)),
              "is_pub": fx.advert_flag("p_content_name", settings.advert_marker),
              "bitrate_rx": fx.bitrate_value("rm_bitrate")}
    if isinstance(anchor, EachDay):
        player["day"] = wall_day("p_date")
    c = _vod_chain(logs, anchor, True, settings, player, {"date_end": local_text("e_date", "utc", settings)})
    return pad(c.select(
        *player, F.col("m_content_type").alias("content_type"), F.col("p_content_name").alias("content_name"),
        F.col("p_streamer").alias("streamer"), F.col("rm_rfgw_id").alias("rfgw_id"),
        F.col("rm_service_group").alias("service_group"), F.col("p_port").alias("port_rfgw"),
        F.col("p_ip").alias("ip_rfgw"), F.col("a_client_id").alias("client_id"), F.col("p_carteId").alias("carteId"),
        "date_end", F.col("a_session_id").alias("sessionId"), F.col("rm_mode").alias("mode_rx"),
        F.lit(OK_STATUS).alias("code_http")), _layout(anchor))


def _catchup_chain(logs: dict[str, DataFrame], anchor: Column | None) -> DataFrame:
    g = logs["resource_grant"] if anchor is None else on_day(logs["resource_grant"], anchor)
    chain = reservation_chain(g, logs["usrm_rx"], logs["usrm_tx"])
    ends = first_catchup_end(logs["catchup_http"]).select(F.col("ondemand_session_id").alias("end_session"),
                                                          F.col("date_end").alias("end_date"))
    chain = chain.join(ends, chain["r_ondemand_session_id"] == ends["end_session"], "inner")
    starts = catchup_starts(logs["catchup_start"]).select(
        F.col("date").alias("c_date"), F.col("content_name").alias("c_content_name"),
        F.col("control_session").alias("c_session"), F.col("client_id").alias("c_client_id"),
        F.col("carteId").alias("c_carteId"))
    return chain.join(starts, chain["g_ondemand_session_id"] == starts["c_session"], "left")


def catchup_sessions(logs: dict[str, DataFrame], anchor: Column, settings: Settings = DEFAULT) -> DataFrame:
    """Successful catch-up plays of the anchor day as session facts."""
    c = _catchup_chain(logs, anchor)
    return pad(c.select(
        floor_seconds(local_time("r_date", "local")).alias("date"),
        local_text("c_date", "utc", settings).alias("date_start_video"), F.lit("catchup").alias("content_type"),
        F.col("c_content_name").alias("content_name"),
        fx.advert_flag("c_content_name", settings.advert_marker).alias("is_pub"),
        fx.bitrate_value("r_bitrate").alias("bitrate_rx"), fx.gateway_id("r_service_group").alias("rfgw_id"),
        F.col("r_service_group").alias("service_group"), F.col("r_port_rfgw").alias("port_rfgw"),
        F.col("r_ip_rfgw").alias("ip_rfgw"), F.col("c_client_id").alias("client_id"),
        F.col("c_carteId").alias("carteId"), local_text("end_date", "utc", settings).alias("date_end"),
        F.col("r_mode").alias("mode_rx"), F.lit(OK_STATUS).alias("code_http"),
        F.col("g_ondemand_session_id").alias("ondemand_session_id"), *_day(anchor, "g_date")), _layout(anchor))


def catchup_lookup_errors(catchup_http: DataFrame, anchor: Column | None, status: str | None = None,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Failed catch-up asset lookups of the anchor day, with content, card and advert flag."""
    g = catchup_lookups(catchup_http)
    g = g if anchor is None else on_day(g, anchor)
    g = g.where(failed() if status is None else (F.col("code_http") == status))
    return g.select(floor_seconds(local_time("date", "utc", settings)).alias("date"),
                    F.lit("catchup").alias("content_type"), "content_name",
                    fx.advert_flag("content_name", settings.advert_marker).alias("is_pub"), "carteId", "code_http",
                    *_day(anchor, "date"))


def catchup_post_errors(catchup_http: DataFrame, anchor: Column | None, settings: Settings = DEFAULT) -> DataFrame:
    """Failed catch-up session requests of the anchor day."""
    p = catchup_http.where(F.col("method") == "POST")
    p = p if anchor is None else on_day(p, anchor)
    return p.where(failed()).select(floor_seconds(local_time("date", "utc", settings)).alias("date"), "code_http",
                                    F.lit("catchup").alias("content_type"), F.lit("false").alias("is_pub"),
                                    *_day(anchor, "date"))


def first_setups(vod_setup: DataFrame) -> DataFrame:
    """First setup time of every asset and card: all that later failures need of past setups.

    A daily batch can keep this small table and need not read the history of the setup log.
    """
    return vod_setups(vod_setup).where(F.col("content_name").isNotNull() & F.col("carteId").isNotNull()) \
        .groupBy(F.col("content_name").alias("s_content_name"), F.col("carteId").alias("s_carteId")) \
        .agg(F.min(utc_sec("date")).alias("s_first"))


def typed_tuning_errors(tuning: DataFrame, first_setup: DataFrame, anchor: Column | None) -> DataFrame:
    """Distinct tuning failures typed catch-up (controlSession in the name) or VoD (an earlier setup)."""
    t = tuning_responses(tuning)
    t = t if anchor is None else on_day(t, anchor)
    t = t.where((F.col("error") == "true") & F.col("content_name").rlike("^[A-Z]")).select(
        "date", "code_http", "x_srm_error_message", "carteId", "content_name", utc_sec("date").alias("t_s"))
    # A setup exists at or before the failure exactly when the earliest one does.
    j = t.join(first_setup, (t["content_name"] == first_setup["s_content_name"])
               & (t["carteId"] == first_setup["s_carteId"]), "left")
    typed = j.withColumn("content_type", F.when(F.substring("content_name", 2, 1 << 30).contains("controlSession"),
                                                F.lit("catchup"))
                         .when(F.col("s_first") <= F.col("t_s"), F.lit("vod")))
    return typed.select("date", "code_http", "x_srm_error_message", "carteId", "content_name",
                        "content_type").distinct()


def tuning_errors(tuning: DataFrame, first_setup: DataFrame, anchor: Column,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Tuning failures of the anchor day as session facts, given the ``first_setups`` of all time."""
    e = typed_tuning_errors(tuning, first_setup, anchor)
    return e.select(floor_seconds(local_time("date", "utc", settings)).alias("date"), "content_type",
                    "content_name", F.lit("false").alias("is_pub"), "carteId", "code_http", "x_srm_error_message",
                    *_day(anchor, "date"))


def session_error_facts(logs: dict[str, DataFrame], anchor: Column, settings: Settings = DEFAULT) -> DataFrame:
    """The three failure branches of the daily report, padded to the session fact."""
    layout = _layout(anchor)
    setups = logs["first_setup"] if "first_setup" in logs else first_setups(logs["vod_setup"])
    return (pad(catchup_lookup_errors(logs["catchup_http"], anchor, settings=settings), layout)
            .unionByName(pad(catchup_post_errors(logs["catchup_http"], anchor, settings), layout))
            .unionByName(pad(tuning_errors(logs["tuning"], setups, anchor, settings), layout)))


def ondemand_daily_report(logs: dict[str, DataFrame], anchor: Column, settings: Settings = DEFAULT) -> DataFrame:
    """Every VoD and catch-up success and failure of the anchor day, categorised and null-filled.

    With ``EachDay`` every driving row is anchored on its own day and the
    report of all those days comes out of one plan, with a leading ``day``.
    """
    facts = (vod_sessions(logs, anchor, settings)
             .unionByName(catchup_sessions(logs, anchor, settings))
             .unionByName(session_error_facts(logs, anchor, settings)))
    facts = fill_dashboard_nulls(facts.withColumn("error_category", error_category("x_srm_error_message")))
    if isinstance(anchor, EachDay):
        facts = facts.select("day", *[c for c in facts.columns if c != "day"])
    return facts


def provider_bandwidth_report(report: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily report rows of one content provider's titles, with their bitrate."""
    return report.where(F.col("content_name").contains(settings.provider_marker)).select(
        "date", "date_end", "content_type", "content_name", "bitrate_rx")


# All-days reports: raw text, no clock shift, no null fill.

def catchup_report(logs: dict[str, DataFrame]) -> DataFrame:
    """Catch-up successes and failures over all loaded days, as raw text."""
    c = _catchup_chain(logs, None)
    ok = c.select(F.col("r_date").alias("date"), F.col("c_date").alias("date_start_video"),
                  F.lit("catchup").alias("content_type"), F.col("c_content_name").alias("content_name"),
                  F.col("r_bitrate").alias("bitrate_rx"), F.col("r_service_group").alias("service_group"),
                  F.col("r_port_rfgw").alias("port_rfgw"), F.col("r_ip_rfgw").alias("ip_rfgw"),
                  F.col("c_client_id").alias("client_id"), F.col("c_carteId").alias("carteId"),
                  F.col("end_date").alias("date_end"), F.col("r_mode").alias("mode_rx"),
                  F.lit(OK_STATUS).alias("code_http"), F.col("g_ondemand_session_id").alias("ondemand_session_id"))
    lookups = catchup_lookups(logs["catchup_http"]).where(failed()).select(
        "date", "content_type", "content_name", "carteId", "code_http")
    posts = logs["catchup_http"].where((F.col("method") == "POST") & failed()).select(
        "date", F.lit("catchup").alias("content_type"), "code_http")
    return pad_text(ok, RAW_FACT).unionByName(pad_text(lookups, RAW_FACT)).unionByName(pad_text(posts, RAW_FACT))


def vod_report(logs: dict[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """VoD successes (matched without time bounds) and tuning failures over all loaded days, as raw text."""
    c = _vod_chain(logs, None, False, settings)
    ok = c.select(F.col("m_date").alias("date"), F.col("m_content_type").alias("content_type"),
                  F.col("p_content_name").alias("content_name"), F.col("p_streamer").alias("streamer"),
                  F.col("rm_bitrate").alias("bitrate_rx"), F.col("rm_service_group").alias("service_group"),
                  F.col("p_port").alias("port_rfgw"), F.col("p_ip").alias("ip_rfgw"),
                  F.col("a_client_id").alias("client_id"), F.col("p_carteId").alias("carteId"),
                  F.col("e_date").alias("date_end"), F.col("a_session_id").alias("sessionId"),
                  F.col("rm_mode").alias("mode_rx"), F.lit(OK_STATUS).alias("code_http"))
    errors = typed_tuning_errors(logs["tuning"], first_setups(logs["vod_setup"]), None)
    return pad_text(errors, RAW_FACT).unionByName(pad_text(ok, RAW_FACT))


def vod_probe_report(player_setup: DataFrame, session_assign: DataFrame, anchor: Column,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Each anchor-day player with every session assignment of its RTSP sequence number."""
    p = on_day(player_setup, anchor).select(
        F.col("date").alias("date_normal"), utc_sec("date").alias("date_3av"),
        F.col("streamer").alias("streamer_3av"), F.col("url").alias("url_3av"), F.col("cseq").alias("p_cseq"))
    a = session_assign.where(F.col("cseq").isNotNull()).select(F.col("cseq").alias("a_cseq"),
                                                               F.col("date").alias("a_date"))
    hot = hot_values(on_day(player_setup, anchor), session_assign, "cseq", settings.pairs_per_task)
    j = spread_join(p, a, "p_cseq", "a_cseq", hot)
    return j.select("date_normal", "date_3av", "streamer_3av",
                    F.coalesce("a_cseq", F.lit("null")).alias("cseq"),
                    F.coalesce("a_date", F.lit(settings.probe_missing_date)).alias("date_3v"), "url_3av")


# Jobs over a log store folder.  Without an explicit anchor, reports run on the
# first day of their driving logs.

# The logs the on-demand reports read.
ONDEMAND_LOGS = ("usrm_rx", "usrm_tx", "resource_grant", "vod_setup", "player_setup", "session_assign",
                  "tuning", "vod_start", "session_end", "catchup_http", "catchup_start")


def _logs(spark: SparkSession, root: str, anchor: str | None = None, look_ahead_days: int | None = None,
          first_setup: DataFrame | None = None) -> dict[str, DataFrame]:
    s = day_store(spark, root, anchor, look_ahead_days)
    logs = {t: s[t] for t in ONDEMAND_LOGS}
    logs["first_setup"] = first_setups(LogStore(spark, root)["vod_setup"]) if first_setup is None else first_setup
    return logs


def granted_reservations_job(spark: SparkSession, root: str, anchor: str | None = None,
                             look_ahead_days: int | None = None) -> DataFrame:
    s = day_store(spark, root, anchor, look_ahead_days)
    return granted_reservations(s["resource_grant"], s["usrm_rx"], s["usrm_tx"],
                                anchor_value(anchor, s["resource_grant"]))


def tuning_spans_job(spark: SparkSession, root: str) -> DataFrame:
    return tuning_spans(LogStore(spark, root)["tuning"])


def first_catchup_end_job(spark: SparkSession, root: str) -> DataFrame:
    return first_catchup_end(LogStore(spark, root)["catchup_http"])


def join_fanout_audit_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return join_fanout_audit(s["resource_grant"], s["usrm_rx"], s["usrm_tx"])


def session_join_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return session_join_fanout(s["session_assign"], s["tuning"], s["vod_start"], s["session_end"])


def player_setup_match_job(spark: SparkSession, root: str, anchor: str | None = None,
                           look_ahead_days: int | None = None) -> DataFrame:
    s = day_store(spark, root, anchor, look_ahead_days)
    return player_setup_match(s["player_setup"], s["vod_setup"], anchor_value(anchor, s["player_setup"]))


def player_reservation_match_job(spark: SparkSession, root: str, anchor: str | None = None,
                                 look_ahead_days: int | None = None) -> DataFrame:
    s = day_store(spark, root, anchor, look_ahead_days)
    d = anchor_value(anchor, s["player_setup"])
    res = granted_reservations(s["resource_grant"], s["usrm_rx"], s["usrm_tx"], d)
    return player_reservation_match(s["player_setup"], res, d)


def vod_sessions_job(spark: SparkSession, root: str, anchor: str | None = None,
                     look_ahead_days: int | None = None) -> DataFrame:
    logs = _logs(spark, root, anchor, look_ahead_days)
    return vod_sessions(logs, anchor_value(anchor, logs["player_setup"]))


def catchup_sessions_job(spark: SparkSession, root: str, anchor: str | None = None,
                         look_ahead_days: int | None = None) -> DataFrame:
    logs = _logs(spark, root, anchor, look_ahead_days)
    return catchup_sessions(logs, anchor_value(anchor, logs["resource_grant"]))


def catchup_lookup_errors_job(spark: SparkSession, root: str, anchor: str | None = None,
                              look_ahead_days: int | None = None) -> DataFrame:
    h = day_store(spark, root, anchor, look_ahead_days)["catchup_http"]
    return catchup_lookup_errors(h, anchor_value(anchor, h))


def catchup_post_errors_job(spark: SparkSession, root: str, anchor: str | None = None,
                            look_ahead_days: int | None = None) -> DataFrame:
    h = day_store(spark, root, anchor, look_ahead_days)["catchup_http"]
    return catchup_post_errors(h, anchor_value(anchor, h))


def tuning_errors_job(spark: SparkSession, root: str, anchor: str | None = None, look_ahead_days: int | None = None,
                      first_setup: DataFrame | None = None) -> DataFrame:
    """Tuning failures. Pass ``incremental.first_setups_until`` to read one day of setups instead of all."""
    logs = _logs(spark, root, anchor, look_ahead_days, first_setup)
    return tuning_errors(logs["tuning"], logs["first_setup"], anchor_value(anchor, logs["tuning"]))


def _report_anchor(logs: dict[str, DataFrame], anchor: str | None) -> Column:
    return anchor_value(anchor, logs["resource_grant"], logs["player_setup"], logs["tuning"], logs["catchup_http"])


def session_error_facts_job(spark: SparkSession, root: str, anchor: str | None = None, look_ahead_days: int | None = None,
                            first_setup: DataFrame | None = None) -> DataFrame:
    logs = _logs(spark, root, anchor, look_ahead_days, first_setup)
    return session_error_facts(logs, anchor_value(anchor, logs["tuning"], logs["catchup_http"]))


@publishable("ondemand_daily_report")
def ondemand_daily_report_job(spark: SparkSession, root: str, anchor: str | None = None,
                              look_ahead_days: int | None = None, first_setup: DataFrame | None = None) -> DataFrame:
    """The daily report. With an anchor and a look-ahead, only the days around the anchor are read, besides
    the setup log for its ``first_setups`` unless those are given."""
    logs = _logs(spark, root, anchor, look_ahead_days, first_setup)
    return ondemand_daily_report(logs, _report_anchor(logs, anchor))


def ondemand_report_all_days_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily report of every day with driving rows, in one plan, with a leading ``day`` column."""
    return ondemand_daily_report(_logs(spark, root), EachDay())


@publishable("provider_bandwidth_report", csv=True)
def provider_bandwidth_report_job(spark: SparkSession, root: str, anchor: str | None = None, look_ahead_days: int | None = None,
                                  first_setup: DataFrame | None = None) -> DataFrame:
    return provider_bandwidth_report(ondemand_daily_report_job(spark, root, anchor, look_ahead_days, first_setup))


def publish_daily_reports(spark: SparkSession, root: str, publish_to: str, anchor: str, look_ahead_days: int | None = None,
                          first_setup: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish the anchor day's report and its provider extract, which has an index of its own and CSV files.
    The report is computed once; both published tables are returned."""
    report = ondemand_daily_report_job(spark, root, anchor, look_ahead_days, first_setup, publish_to=publish_to)
    folder = publish_report(provider_bandwidth_report(report), publish_to, "provider_bandwidth_report", anchor, csv=True)
    return report, spark.read.parquet(f"{folder}/rows")


@publishable("catchup_report", csv=True)
def catchup_report_job(spark: SparkSession, root: str) -> DataFrame:
    return catchup_report(_logs(spark, root))


@publishable("vod_report")
def vod_report_job(spark: SparkSession, root: str) -> DataFrame:
    return vod_report(_logs(spark, root))


@publishable("vod_probe_report")
def vod_probe_report_job(spark: SparkSession, root: str, anchor: str | None = None,
                         look_ahead_days: int | None = None) -> DataFrame:
    s = day_store(spark, root, anchor, look_ahead_days)
    # Sequence numbers match assignments of any day.
    return vod_probe_report(s["player_setup"], LogStore(spark, root)["session_assign"], anchor_value(anchor, s["player_setup"]))
