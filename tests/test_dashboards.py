import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlog.plans import audits, dashboards
from playlog.plans.normalize_sql import card_of, third_part
from playlog.plans import audits_sql, dashboards_sql
from playlog.schemas import schema_of
from tests.compare import assert_same, duck

CASES = [
    (dashboards.error_category_daily_counts_job, dashboards_sql.ERROR_CATEGORY_DAILY_COUNTS_SQL),
    (dashboards.catchup_funnel_daily_job, dashboards_sql.CATCHUP_FUNNEL_DAILY_SQL),
    (dashboards.top_assets_daily_job, dashboards_sql.TOP_ASSETS_DAILY_SQL),
    (dashboards.setup_player_pairs_job, dashboards_sql.SETUP_PLAYER_PAIRS_SQL),
    (audits.duplicate_log_lines_job, audits_sql.DUPLICATE_LOG_LINES_SQL),
    (audits.log_row_validation_job, audits_sql.LOG_ROW_VALIDATION_SQL),
    (audits.grant_request_reconciliation_job, audits_sql.GRANT_REQUEST_RECONCILIATION_SQL),
    (audits.reservation_trace_job, audits_sql.RESERVATION_TRACE_SQL),
]


@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, ref):
    assert_same(job(spark, root), root, ref)


def _rank_ok(values, q, got):
    """``got`` is a value whose 1-based ascending rank lies within n/100 of ceil(q n)."""
    n = len(values)
    target = math.ceil(q * n)
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= n / 100 + 1e-9 for r in ranks)


LATENCY_SQL = """
SELECT regexp_extract(r.service_group, '(.+?_U)', 1) AS rfgw_id,
       CAST(try_cast(replace(replace(r.date, '/', '-'), ',', '.') AS TIMESTAMP) AS DATE) AS day,
       epoch_us(try_cast(replace(replace(x.date, '/', '-'), ',', '.') AS TIMESTAMP)) // 1000
       - epoch_us(try_cast(replace(replace(r.date, '/', '-'), ',', '.') AS TIMESTAMP)) // 1000 AS lat
FROM usrm_rx r JOIN usrm_tx x ON r.ondemand_session_id = x.ondemand_session_id AND r.cseq = x.cseq
WHERE r.mode IN ('unicast', 'multicast')
"""


def test_reply_latency_quantiles_ranks(spark, root):
    groups = {}
    for rfgw, day, lat in duck(root).execute(LATENCY_SQL).fetchall():
        if lat is not None and 0 <= lat < 10000:
            groups.setdefault((rfgw, day.isoformat()), []).append(lat)
    rows = dashboards.reply_latency_quantiles_job(spark, root).collect()
    assert {(r["rfgw_id"], r["day"].isoformat()) for r in rows} == set(groups)
    for r in rows:
        vals = groups[(r["rfgw_id"], r["day"].isoformat())]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            assert _rank_ok(vals, q, r[col]), (r, q)


DURATION_SQL = """
WITH s AS (SELECT session_id, min(try_cast(replace(replace(date, '/', '-'), ',', '.') AS TIMESTAMP)) AS st
           FROM vod_start WHERE session_id IS NOT NULL GROUP BY 1),
e AS (SELECT session_id, try_cast(replace(replace(date, '/', '-'), ',', '.') AS TIMESTAMP) AS en FROM session_end)
SELECT CAST(timezone('Europe/Paris', timezone('UTC', s.st)) AS DATE) AS day,
       epoch_us(min(e.en)) // 1000000 - epoch_us(s.st) // 1000000 AS d
FROM s JOIN e ON e.session_id = s.session_id AND e.en >= s.st GROUP BY s.session_id, s.st
"""


def test_session_duration_quantiles_ranks(spark, root):
    groups = {}
    for day, d in duck(root).execute(DURATION_SQL).fetchall():
        groups.setdefault(day.isoformat(), []).append(d)
    rows = dashboards.session_duration_quantiles_job(spark, root).collect()
    assert {r["day"].isoformat() for r in rows} == set(groups)
    for r in rows:
        vals = groups[r["day"].isoformat()]
        assert r["n"] == len(vals)
        for q, col in ((0.25, "p25_s"), (0.5, "p50_s"), (0.75, "p75_s"), (0.99, "p99_s")):
            assert _rank_ok(vals, q, r[col]), (r, q)


CARDS_SQL = f"""
WITH c AS (SELECT date, {third_part('client_id_reverse')} AS card FROM vod_setup
           UNION ALL SELECT date, {card_of('client_id')} FROM catchup_start)
SELECT CAST(timezone('Europe/Paris', timezone('UTC', try_cast(replace(replace(date, '/', '-'), ',', '.') AS TIMESTAMP))) AS DATE) AS day,
       count(DISTINCT card) FROM c WHERE card IS NOT NULL AND card <> '' GROUP BY 1 HAVING day IS NOT NULL
"""


def test_distinct_cards_within_two_percent(spark, root):
    exact = {d.isoformat(): n for d, n in duck(root).execute(CARDS_SQL).fetchall()}
    rows = dashboards.distinct_cards_daily_job(spark, root).collect()
    assert {r["day"].isoformat() for r in rows} == set(exact)
    for r in rows:
        assert abs(r["cards_estimate"] - exact[r["day"].isoformat()]) <= 0.02 * exact[r["day"].isoformat()]


def test_vod_setup_trace_keeps_every_player(spark, root):
    from playlog.functions.time import wall_day
    from playlog.sources.logs import read_table
    trace = audits.vod_setup_trace_job(spark, root)
    players = read_table(spark, root, "player_setup")
    first = players.select(F.min(wall_day("date"))).first()[0]
    day_players = players.where(wall_day("date") == F.lit(first))
    assert trace.select("player_date").distinct().count() == day_players.select("date").distinct().count()
    assert trace.count() >= day_players.count()


def test_vod_setup_trace_joins_nothing_after_the_sessions_of_a_sequence_number(spark):
    """Many sessions share a number, so each later join would move all of their pairs."""
    logs = {t: spark.createDataFrame([], schema_of(t)) for t in (
        "player_setup", "vod_setup", "resource_grant", "usrm_rx", "usrm_tx", "session_assign", "tuning", "vod_start",
        "session_end")}
    plan = audits.vod_setup_trace(logs, F.lit("2026-03-27").cast("date"))._jdf.queryExecution().analyzed().toString()
    assert "a_cseq" in next(line for line in plan.splitlines() if "Join" in line)
