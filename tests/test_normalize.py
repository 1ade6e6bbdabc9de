import pytest

from playlog.plans import normalize as nz
from playlog.plans import normalize_sql as sql
from tests.compare import assert_same

CASES = [
    (nz.catchup_lookup_fields_job, sql.CATCHUP_LOOKUP_FIELDS_SQL),
    (nz.vod_setup_fields_job, sql.VOD_SETUP_FIELDS_SQL),
    (nz.player_setup_fields_job, sql.PLAYER_SETUP_FIELDS_SQL),
    (nz.catchup_start_fields_job, sql.CATCHUP_START_FIELDS_SQL),
    (nz.tuning_fields_job, sql.TUNING_FIELDS_SQL),
    (nz.error_categories_job, sql.ERROR_CATEGORIES_SQL),
    (nz.clock_alignment_job, sql.CLOCK_ALIGNMENT_SQL),
    (nz.advert_flags_job, sql.ADVERT_FLAGS_SQL),
    (nz.dashboard_null_fill_job, sql.DASHBOARD_NULL_FILL_SQL),
    (nz.log_day_scan_job, sql.LOG_DAY_SCAN_SQL),
]


@pytest.mark.parametrize("job,ref", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, job, ref):
    assert_same(job(spark, root), root, ref)
