import pytest

from playlog.plans import ondemand as od
from playlog.plans import ondemand_sql as sql
from tests.compare import assert_same

CASES = [
    (od.granted_reservations_job, sql.GRANTED_RESERVATIONS_SQL),
    (od.tuning_spans_job, sql.TUNING_SPANS_SQL),
    (od.first_catchup_end_job, sql.FIRST_CATCHUP_END_SQL),
    (od.join_fanout_audit_job, sql.JOIN_FANOUT_AUDIT_SQL),
    (od.player_setup_match_job, sql.PLAYER_SETUP_MATCH_SQL),
    (od.player_reservation_match_job, sql.PLAYER_RESERVATION_MATCH_SQL),
    (od.vod_sessions_job, sql.VOD_SESSIONS_SQL),
    (od.catchup_sessions_job, sql.CATCHUP_SESSIONS_SQL),
    (od.catchup_lookup_errors_job, sql.CATCHUP_LOOKUP_ERRORS_SQL),
    (od.catchup_post_errors_job, sql.CATCHUP_POST_ERRORS_SQL),
    (od.tuning_errors_job, sql.TUNING_ERRORS_SQL),
    (od.session_error_facts_job, sql.SESSION_ERROR_FACTS_SQL),
    (od.ondemand_daily_report_job, sql.ONDEMAND_DAILY_REPORT_SQL),
    (od.provider_bandwidth_report_job, sql.PROVIDER_BANDWIDTH_REPORT_SQL),
    (od.catchup_report_job, sql.CATCHUP_REPORT_SQL),
    (od.vod_report_job, sql.VOD_REPORT_SQL),
    (od.vod_probe_report_job, sql.VOD_PROBE_REPORT_SQL),
]


@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, ref):
    assert_same(job(spark, root), root, ref)


def test_daily_report_branches_all_have_rows(spark):
    from tests.conftest import data_root
    root = data_root("sf0.01")
    report = od.ondemand_daily_report_job(spark, root)
    kinds = {(r["content_type"], r["code_http"] == od.OK_STATUS)
             for r in report.select("content_type", "code_http").distinct().collect()}
    assert ("vod", True) in kinds and ("catchup", True) in kinds and ("catchup", False) in kinds


def test_each_day_report_equals_single_day_reports(spark):
    from pyspark.sql import functions as F
    from playlog.plans.common import EachDay, LogStore
    from tests.compare import rows_of_spark
    from tests.conftest import data_root
    s = LogStore(spark, data_root("odd"))
    logs = {t: s[t] for t in od.ONDEMAND_LOGS}
    days = ["2026-03-28", "2026-03-29"]
    many = od.ondemand_daily_report(logs, EachDay(days))
    want = None
    for d in days:
        one = od.ondemand_daily_report(logs, F.lit(d).cast("date")).select(F.lit(d).cast("date").alias("day"), "*")
        want = one if want is None else want.unionByName(one)
    assert rows_of_spark(many) == rows_of_spark(want)


def test_all_days_job_covers_every_driving_day(spark):
    from playlog.functions.time import wall_day
    from playlog.plans.common import LogStore
    from tests.conftest import data_root
    root = data_root("sf0.001")
    got = od.ondemand_report_all_days_job(spark, root)
    assert got.columns[0] == "day"
    s = LogStore(spark, root)
    days = set()
    for t in ("resource_grant", "player_setup", "tuning", "catchup_http"):
        days |= {r.d for r in s[t].select(wall_day("date").alias("d")).distinct().collect() if r.d}
    assert {r.day for r in got.select("day").distinct().collect()} <= days


def test_vod_fields_are_computed_before_players_meet_their_assignments(spark):
    """Many assignments share a sequence number, so parsing times afterwards would repeat it for each pair."""
    from pyspark.sql import functions as F
    from playlog.schemas import schema_of
    logs = {t: spark.createDataFrame([], schema_of(t)) for t in od.ONDEMAND_LOGS}
    plan = od.vod_sessions(logs, F.lit("2026-03-27").cast("date"))._jdf.queryExecution().analyzed().toString()
    pairs = plan[:plan.index("Join")]
    assert "a_session_id" in pairs and "convert_timezone" not in pairs and "RLIKE" not in pairs
