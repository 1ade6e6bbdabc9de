import os
import tempfile

import pytest
from pyspark.sql import functions as F

from playlog.schemas import LOG_DIRECTORIES, schema_of
from playlog.sources.logs import blank_as_null, read_table, scan_log_days
from tests.compare import rows_of_spark
from tests.conftest import data_root


def _write_tree(root, table, days_rows):
    for day, lines in days_rows.items():
        d = os.path.join(root, LOG_DIRECTORIES[table], day)
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, "data.csv"), "w") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_scan_csv_tree_by_day_range(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up trap lines: a blank state, a quoted empty object, and a day outside the range.
    _write_tree(root, "gateway_snmp", {
        "2026-03-27": ["2026-03-27 10:00:00.000;GW01_U;Alarm", "2026-03-27 10:05:00.000;GW01_U;"],
        "2026-03-28": ['2026-03-28 11:00:00.000;"";OK'],
        "2026-03-30": ["2026-03-30 11:00:00.000;GW02_U;OK"],
    })
    got = scan_log_days(spark, root, "gateway_snmp", "2026-03-27", "2026-03-30", fmt="csv")
    assert got.columns == ["date", "object", "state"]
    assert sorted(got.collect(), key=str) == sorted([
        ("2026-03-27 10:00:00.000", "GW01_U", "Alarm"), ("2026-03-27 10:05:00.000", "GW01_U", None),
        ("2026-03-28 11:00:00.000", None, "OK")], key=str)
    with pytest.raises(ValueError):
        scan_log_days(spark, root, "gateway_snmp", "2026-03-28", "2026-03-28", fmt="csv")
    with pytest.raises(ValueError):
        scan_log_days(spark, root, "gateway_snmp", "2026-03-29", "2026-03-27", fmt="csv")


def test_scan_parquet_store_keeps_every_row_of_the_range(spark):
    root = data_root("odd")
    got = scan_log_days(spark, root, "usrm_rx", "2026-03-28", "2026-03-30")
    raw = read_table(spark, root, "usrm_rx")
    day = F.translate(F.substring("date", 1, 10), "/", "-")
    want = blank_as_null(raw.where((day >= "2026-03-28") & (day < "2026-03-30")))
    assert rows_of_spark(got) == rows_of_spark(want)
    assert got.schema == schema_of("usrm_rx")
