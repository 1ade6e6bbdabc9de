import pytest

from playlog.plans import capacity
from playlog.plans import capacity_sql as sql
from tests.compare import assert_same

CASES = [
    (capacity.reservation_lifetimes_job, sql.RESERVATION_LIFETIMES_SQL),
    (capacity.service_group_bandwidth_in_use_job, sql.SERVICE_GROUP_BANDWIDTH_IN_USE_SQL),
    (capacity.refusal_congestion_check_job, sql.REFUSAL_CONGESTION_CHECK_SQL),
    (capacity.peak_concurrency_per_gateway_job, sql.PEAK_CONCURRENCY_PER_GATEWAY_SQL),
    (capacity.outage_episodes_job, sql.OUTAGE_EPISODES_SQL),
    (capacity.outage_impact_report_job, sql.OUTAGE_IMPACT_REPORT_SQL),
    (capacity.refusal_rate_windows_job, sql.REFUSAL_RATE_WINDOWS_SQL),
]


@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, ref):
    assert_same(job(spark, root), root, ref)
