import pytest
from pyspark.sql import functions as F

from playlog.plans import bandwidth as bw
from playlog.plans import bandwidth_sql as sql
from tests.compare import assert_same

CASES = [
    (bw.bandwidth_refusals_job, sql.BANDWIDTH_REFUSALS_SQL),
    (bw.outage_intervals_job, sql.OUTAGE_INTERVALS_SQL),
    (bw.refusals_in_outage_job, sql.REFUSALS_IN_OUTAGE_SQL),
    (bw.requests_during_outages_job, sql.REQUESTS_DURING_OUTAGES_SQL),
    (bw.bandwidth_error_report_job, sql.BANDWIDTH_ERROR_REPORT_SQL),
    (bw.reply_request_asof_job, sql.REPLY_REQUEST_ASOF_SQL),
]


@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, ref):
    assert_same(job(spark, root), root, ref)


def test_error_report_has_both_labels(spark, root):
    labels = {r[0] for r in bw.bandwidth_error_report_job(spark, root).select("bw_real_error").distinct().collect()}
    assert labels == {bw.OUTAGE_LABEL, bw.CONGESTION_LABEL}
