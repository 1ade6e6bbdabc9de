"""Physical plans of the reports: native expressions only, no pair-everything joins, pruned scans."""

import pytest

from playlog.plans import audits, bandwidth, capacity, dashboards, exports, normalize, ondemand
from tests.conftest import data_root

JOBS = [
    bandwidth.bandwidth_error_report_job, bandwidth.refusals_in_outage_job, bandwidth.requests_during_outages_job,
    bandwidth.reply_request_asof_job, bandwidth.outage_intervals_job, normalize.clock_alignment_job,
    normalize.tuning_fields_job, ondemand.vod_sessions_job, ondemand.catchup_sessions_job,
    ondemand.ondemand_daily_report_job, ondemand.catchup_report_job, ondemand.vod_report_job,
    ondemand.vod_probe_report_job, ondemand.join_fanout_audit_job, dashboards.error_category_daily_counts_job,
    dashboards.catchup_funnel_daily_job, dashboards.top_assets_daily_job, dashboards.distinct_cards_daily_job,
    dashboards.session_duration_quantiles_job, dashboards.reply_latency_quantiles_job,
    dashboards.setup_player_pairs_job, audits.duplicate_log_lines_job, audits.log_row_validation_job,
    audits.grant_request_reconciliation_job, audits.reservation_trace_job, audits.vod_setup_trace_job,
    capacity.reservation_lifetimes_job, capacity.service_group_bandwidth_in_use_job,
    capacity.refusal_congestion_check_job, capacity.peak_concurrency_per_gateway_job, capacity.outage_episodes_job,
    capacity.refusal_rate_windows_job, exports.report_index_documents_job,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_native_and_has_no_nested_loops(spark, job):
    plan = physical_plan(job(spark, data_root("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    plan = physical_plan(bandwidth.bandwidth_refusals_job(spark, data_root("sf0.001")))
    rx_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "usrm_rx" in line][0]
    assert "url" not in rx_scan.split("ReadSchema")[1] and "ott_component" not in rx_scan.split("ReadSchema")[1]
    assert "PushedFilters: [IsNotNull(ondemand_session_id)" in plan or "IsNotNull(mode)" in plan
