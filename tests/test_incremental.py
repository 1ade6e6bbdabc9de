import tempfile

from pyspark.sql import functions as F

from playlog.functions.time import raw_day
from playlog.plans import incremental
from playlog.plans.common import LogStore
from tests.compare import rows_of_spark
from tests.conftest import data_root


def _expected_backfill(spark, root, days):
    s = LogStore(spark, root)
    out = None
    for d in days:
        part = incremental.bandwidth_errors_for_day(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"], d)
        out = part if out is None else out.unionByName(part)
    return out


def test_backfill_restart_gives_same_rows(spark):
    root = data_root("odd")
    days = incremental.log_days(LogStore(spark, root)["usrm_rx"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Stop after the first three days, then restart with the full range and re-run one day.
    incremental.backfill_bandwidth_errors(spark, root, out, days[:3])
    incremental.backfill_bandwidth_errors(spark, root, out, days)
    again = incremental.backfill_bandwidth_errors(spark, root, out, days[1:2])
    want = _expected_backfill(spark, root, days)
    assert rows_of_spark(again) == rows_of_spark(want)
    assert again.count() > 0


def test_backfill_day_window_keeps_outages_across_midnight(spark):
    root = data_root("sf0.01")
    s = LogStore(spark, root)
    days = incremental.log_days(s["usrm_rx"])
    got = _expected_backfill(spark, root, days)
    from playlog.plans.bandwidth import bandwidth_error_report
    full = bandwidth_error_report(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"])
    full = full.select(F.date_format("date", "yyyy-MM-dd").alias("day"), *incremental.BACKFILL_COLUMNS[1:]) \
        .where(F.col("day").isNotNull())
    assert rows_of_spark(got) == rows_of_spark(full)


def test_backfill_again_replaces_a_changed_day(spark):
    """A day whose requests are gone loses its rows; a row dated far ahead adds no days in between."""
    logs = {t: LogStore(spark, data_root("sf0.01"))[t] for t in ("usrm_rx", "usrm_tx", "gateway_snmp")}
    before, after, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    gone = "2026-03-29"
    for t, df in logs.items():
        df.write.parquet(f"{before}/{t}.parquet")
        changed = df.where(raw_day("date") != gone) if t == "usrm_rx" else df
        far = df.limit(1).withColumn("date", F.lit("9999-01-01 00:00:00.000"))
        changed.union(far).write.parquet(f"{after}/{t}.parquet")
    days = ["2026-03-28", gone]
    first = rows_of_spark(incremental.backfill_bandwidth_errors(spark, before, out, days))
    assert {r[0] for r in first} == set(days)
    assert rows_of_spark(incremental.backfill_bandwidth_errors(spark, after, out, days)) == first
    second = rows_of_spark(incremental.backfill_bandwidth_errors(spark, after, out, days, again=True))
    assert {r[0] for r in second} == {"2026-03-28"}
    assert len(incremental.log_days(LogStore(spark, after)["usrm_rx"])) < 12
