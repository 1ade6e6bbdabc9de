from collections import Counter

import pytest

from playlog.plans import bandwidth, capacity, normalize, ondemand
from tests.conftest import data_root

JOBS = [bandwidth.bandwidth_error_report_job, ondemand.vod_sessions_job, capacity.refusal_rate_windows_job,
        normalize.clock_alignment_job, capacity.peak_concurrency_per_gateway_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_session_time_zone(spark, job):
    root = data_root("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            out[tz] = Counter(tuple(r) for r in job(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["UTC"] == out["Asia/Kolkata"]
