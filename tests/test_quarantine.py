import tempfile

import pytest

from playlog.plans import audits
from playlog.plans.common import LogStore
from tests.compare import rows_of_spark


@pytest.mark.parametrize("table", ["usrm_rx", "usrm_tx", "gateway_snmp"])
def test_bad_rows_are_stored_whole_and_the_others_pass(spark, root, table):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = LogStore(spark, root)[table]
    clean = audits.quarantine(log, table, out)
    bad = spark.read.parquet(out)
    assert clean.columns == log.columns
    assert bad.where("reason IS NULL").count() == 0
    assert rows_of_spark(clean) + rows_of_spark(bad.select(*log.columns)) == rows_of_spark(log)
    assert bad.count() == audits.log_row_validation_job(spark, root).where(f"table_name = '{table}'").count()
