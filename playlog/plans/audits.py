"""Data-quality audits and diagnostic traces of the raw logs.

The reports deliberately keep repeated log lines and multiply rows through
fan-out joins; these jobs show how much of that there is, which rows break the
field rules, which grants have no matching request, and which product used
each reservation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.fields import WHOLE_NUMBER
from playlog.functions.time import epoch_micros, epoch_seconds, local_time, parse_log_time, raw_day
from playlog.operators.reconcile import diff_tables
from playlog.operators.temporal import asof_join, band_join
from playlog.plans.common import LogStore, anchor_value, day_store, on_day
from playlog.plans.normalize import player_setups, vod_setups
from playlog.plans.ondemand import players_of, reservation_chain, tuning_spans, utc_sec
from playlog.settings import DEFAULT, Settings

# Tables whose repeated lines are audited.
DUPLICATE_AUDIT_TABLES = ("usrm_rx", "usrm_tx", "gateway_snmp", "resource_grant", "session_assign", "session_end")

RX_MODES = ("unicast", "multicast", "teardown")
TX_CODES = ("reservation", "teardown_or_ok", "error")
SNMP_STATES = ("Alarm", "OK")


def duplicate_log_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and written day: rows, distinct rows, repeated rows and the most copies of one row.

    Two aggregations: copies per distinct row (nulls equal), then per day.
    """
    out = None
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_day = copies.groupBy(raw_day("date").alias("day")).agg(
            F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.max("copies").cast("long").alias("worst"))
        per_day = per_day.select(F.lit(name).alias("table_name"), "day", "rows", "distinct_rows",
                                 (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "worst")
        out = per_day if out is None else out.unionByName(per_day)
    return out


def _not_in(col: str, values: tuple[str, ...]) -> Column:
    return ~F.coalesce(F.col(col).isin(*values), F.lit(False))


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, broken in rules:
        out = F.when(broken, F.lit(reason)) if out is None else out.when(broken, F.lit(reason))
    return out


def broken_rule(table: str) -> Column:
    """Name of the first field rule that a row of a bandwidth-manager log breaks; null if none."""
    bad_date = ("bad_date", parse_log_time("date").isNull())
    no_session = ("no_session", F.col("ondemand_session_id").isNull())
    if table == "usrm_rx":
        number = F.coalesce(F.col("bitrate").rlike(WHOLE_NUMBER), F.lit(False))
        return _first_failure([bad_date, no_session, ("bad_mode", _not_in("mode", RX_MODES)),
                               ("bad_bitrate", (F.col("mode") != "teardown") & ~number)])
    if table == "usrm_tx":
        return _first_failure([bad_date, no_session, ("bad_code", _not_in("code", TX_CODES))])
    if table == "gateway_snmp":
        return _first_failure([bad_date, ("bad_state", _not_in("state", SNMP_STATES))])
    raise ValueError(f"no rules for {table}")


def log_row_validation(rx: DataFrame, tx: DataFrame, snmp: DataFrame) -> DataFrame:
    """One row per log row that breaks a field rule, with the first rule broken."""
    out = None
    for table, df in (("usrm_rx", rx), ("usrm_tx", tx), ("gateway_snmp", snmp)):
        session = F.col("ondemand_session_id") if table != "gateway_snmp" else F.lit(None).cast("string")
        part = df.select(F.lit(table).alias("table_name"), "date", session.alias("ondemand_session_id"),
                         broken_rule(table).alias("reason"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("reason").isNotNull())


def quarantine(df: DataFrame, table: str, dst: str, mode: str = "errorifexists") -> DataFrame:
    """Write the rows of a log that break a rule whole, with the rule as ``reason``, to
    ``<dst>/table_name=<table>``; returns the other rows unchanged."""
    reason = broken_rule(table)
    df.withColumn("reason", reason).where(F.col("reason").isNotNull()).write.mode(mode).parquet(
        f"{dst.rstrip('/')}/table_name={table}")
    return df.where(reason.isNull())


def grant_request_reconciliation(grants: DataFrame, rx: DataFrame) -> DataFrame:
    """Grants seen by the session manager against unicast requests seen by the bandwidth manager."""
    cols = ["ondemand_session_id", "ip_rfgw", "port_rfgw"]
    return diff_tables(grants.select(*cols), rx.where(F.col("mode") == "unicast").select(*cols), cols)


def reservation_trace(grants: DataFrame, rx: DataFrame, tx: DataFrame, player_setup: DataFrame,
                      catchup_start: DataFrame, anchor: Column, settings: Settings = DEFAULT) -> DataFrame:
    """Which product used each anchor-day reservation: the VoD player on its RF address, or the catch-up start."""
    chain = reservation_chain(on_day(grants, anchor), rx, tx).select(
        F.col("g_ondemand_session_id").alias("ondemand_session_id_2v"), F.col("g_date").alias("date_2v"),
        F.col("x_date").alias("date_tx"), F.col("x_ip_rfgw").alias("ip_rfgw_tx"),
        F.col("x_port_rfgw").alias("port_rfgw_tx"), F.col("r_bitrate").alias("bitrate_rx"),
        epoch_seconds(local_time("x_date", "local")).alias("tx_s"))
    p = player_setup.select(F.col("date").alias("date_player"), F.col("url").alias("url_player"),
                            F.col("ip_rfgw").alias("p_ip"), F.col("port_rfgw").alias("p_port"),
                            epoch_seconds(local_time("date", "utc", settings)).alias("p_s"))
    with_player = band_join(chain, p, ["ip_rfgw_tx", "port_rfgw_tx"], ["p_ip", "p_port"], "tx_s", "p_s",
                            -29, 1, how="left")
    c = catchup_start.select(F.col("control_session").alias("c_session"), F.col("date").alias("date_catchup_start"),
                             F.col("content_name").alias("content_name_catchup"))
    out = with_player.join(c, with_player["ondemand_session_id_2v"] == c["c_session"], "left")
    return out.select("ondemand_session_id_2v", "date_2v", "date_tx", "ip_rfgw_tx", "port_rfgw_tx", "bitrate_rx",
                      "date_player", "url_player", "date_catchup_start", "content_name_catchup")


def vod_setup_trace(logs: dict[str, DataFrame], anchor: Column, settings: Settings = DEFAULT) -> DataFrame:
    """Each anchor-day VoD play with the time of every step, setup to end.

    Per player: the latest VoD setup of its asset and card up to a minute
    before it, the latest reservation request on its RF address up to ten
    seconds before it, every session assignment of its sequence number within
    five minutes, and that session's first and last tuning, first start and
    first end.  Per-session steps are aggregated before they are joined, so a
    session with many rows adds one row, not a product of them.
    """
    p = players_of(logs["player_setup"], anchor).select(
        F.col("date").alias("player_date"), "cseq", "client_id", F.col("ip_rfgw").alias("p_ip"),
        F.col("port_rfgw").alias("p_port"), F.col("content_name").alias("p_content"),
        F.col("carteId").alias("p_card"), utc_sec("date").alias("p_s"),
        epoch_seconds(local_time("date", "utc", settings)).alias("p_local_s"))
    s = vod_setups(logs["vod_setup"]).select(
        F.col("date").alias("setup_date"), F.col("content_name").alias("s_content"), F.col("carteId").alias("s_card"),
        utc_sec("date").alias("s_s"), epoch_micros(local_time("date", "local")).alias("s_us"))
    t = asof_join(p, s, ["p_content", "p_card"], ["s_content", "s_card"], "p_s", "s_s", "s_us",
                  slack=0, tolerance=60, how="left", bucket_seconds=settings.bucket_seconds, ties="one")
    t = t.drop("s_content", "s_card", "s_s", "s_us")
    chain = reservation_chain(logs["resource_grant"], logs["usrm_rx"], logs["usrm_tx"]).where(
        F.col("r_date").isNotNull() & F.col("x_ip_rfgw").isNotNull())
    lt = local_time("r_date", "local")
    g = chain.select(F.col("r_date").alias("request_date"), F.col("g_date").alias("grant_date"),
                     F.col("x_ip_rfgw").alias("g_ip"), F.col("x_port_rfgw").alias("g_port"),
                     epoch_seconds(lt).alias("g_s"), epoch_micros(lt).alias("g_us"))
    t = asof_join(t, g, ["p_ip", "p_port"], ["g_ip", "g_port"], "p_local_s", "g_s", "g_us",
                  slack=0, tolerance=10, how="left", bucket_seconds=settings.bucket_seconds, ties="one")
    t = t.drop("g_ip", "g_port", "g_s", "g_us")
    a = logs["session_assign"].where(F.col("cseq").isNotNull()).select(
        F.col("cseq").alias("a_cseq"), F.col("session_id"), F.col("date").alias("assign_date"),
        utc_sec("date").alias("a_s"))
    spans = tuning_spans(logs["tuning"]).groupBy(F.col("sessionId_4v").alias("t_session")).agg(
        F.min("date_min_4v").alias("tuning_first"), F.max("date_max_4v").alias("tuning_last"))
    starts = logs["vod_start"].groupBy(F.col("session_id").alias("v_session")).agg(F.min("date").alias("start_date"))
    ends = logs["session_end"].groupBy(F.col("session_id").alias("e_session")).agg(F.min("date").alias("end_date"))
    a = a.join(spans, a["session_id"] == spans["t_session"], "left") \
        .join(starts, a["session_id"] == starts["v_session"], "left") \
        .join(ends, a["session_id"] == ends["e_session"], "left").drop("t_session", "v_session", "e_session")
    # Players of a common sequence number meet many sessions, so nothing is shuffled after this join.
    lo, hi = settings.assign_band
    t = band_join(t, a, ["cseq"], ["a_cseq"], "p_s", "a_s", lo, hi, how="left")
    return t.select("player_date", "cseq", "client_id", F.col("p_content").alias("content_name"),
                    F.col("p_card").alias("carteId"), F.col("p_ip").alias("ip_rfgw"), F.col("p_port").alias("port_rfgw"),
                    "setup_date", "grant_date", "request_date", "assign_date", "session_id", "tuning_first",
                    "tuning_last", "start_date", "end_date")


# Jobs over a log store folder.

def duplicate_log_lines_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return duplicate_log_lines({t: s[t] for t in DUPLICATE_AUDIT_TABLES})


def log_row_validation_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return log_row_validation(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"])


def grant_request_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    s = LogStore(spark, root)
    return grant_request_reconciliation(s["resource_grant"], s["usrm_rx"])


def reservation_trace_job(spark: SparkSession, root: str, anchor: str | None = None,
                          look_ahead_days: int | None = None) -> DataFrame:
    s = day_store(spark, root, anchor, look_ahead_days)
    return reservation_trace(s["resource_grant"], s["usrm_rx"], s["usrm_tx"], s["player_setup"], s["catchup_start"],
                             anchor_value(anchor, s["resource_grant"]))


def vod_setup_trace_job(spark: SparkSession, root: str, anchor: str | None = None,
                        look_ahead_days: int | None = None) -> DataFrame:
    """The trace; with a look-ahead, sessions that end later than that have no end."""
    s = day_store(spark, root, anchor, look_ahead_days)
    logs = {t: s[t] for t in ("player_setup", "vod_setup", "resource_grant", "usrm_rx", "usrm_tx",
                              "session_assign", "tuning", "vod_start", "session_end")}
    return vod_setup_trace(logs, anchor_value(anchor, s["player_setup"]), settings=DEFAULT)
