"""Jobs that read only the days they need have the rows of jobs that read everything."""

import tempfile

import pytest
from pyspark.sql import functions as F

from playlog.functions.time import raw_day
from playlog.plans import audits, bandwidth, incremental, ondemand
from playlog.plans.common import LogStore
from playlog.schemas import LOG_DIRECTORIES, columns_of
from playlog.sources.logs import index_log_days, read_config, read_table, scan_log_days
from tests.compare import rows_of_spark
from tests.conftest import data_root

LOGS = (*ondemand.ONDEMAND_LOGS, "gateway_snmp")


@pytest.fixture(scope="module")
def store(spark):
    """The sample logs, partitioned by their written day."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in LOGS:
        read_table(spark, data_root("sf0.01"), t).withColumn("day", raw_day("date")).write.partitionBy("day").parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("day", ["2026-03-28", "2026-03-30"])
def test_daily_report(spark, day):
    root = data_root("sf0.01")
    whole = rows_of_spark(ondemand.ondemand_daily_report_job(spark, root, day))
    assert whole and rows_of_spark(ondemand.ondemand_daily_report_job(spark, root, day, look_ahead_days=1)) == whole


def test_tuning_errors_read_one_day_of_setups(spark, store, monkeypatch):
    kept, read = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    days = [f"2026-03-{d}" for d in (28, 29, 30)]
    plain = incremental.LogStore
    monkeypatch.setattr(incremental, "LogStore", lambda spark, root, *days: read.append(days) or plain(spark, root, *days))
    for day in days + days[-1:]:
        setups = incremental.first_setups_until(spark, store, kept, day)
        for job in (ondemand.tuning_errors_job, ondemand.session_error_facts_job):
            whole = rows_of_spark(job(spark, store, day))
            assert whole and rows_of_spark(job(spark, store, day, look_ahead_days=0, first_setup=setups)) == whole
    assert read == [("1970-01-01", "2026-03-29"), ("2026-03-29", "2026-03-30"), ("2026-03-30", "2026-03-31")]


@pytest.mark.parametrize("job", [audits.reservation_trace_job, audits.vod_setup_trace_job])
def test_traces(spark, store, job):
    day = "2026-03-28"
    whole = rows_of_spark(job(spark, store, day))
    assert whole and rows_of_spark(job(spark, store, day, look_ahead_days=1)) == whole


def test_bandwidth_errors_of_a_day_know_older_outages(spark, store):
    """Each gateway goes down on the first day here; two come back days later, the others never."""
    gateways = [r[0] for r in bandwidth.bandwidth_error_report_job(spark, store).select("rfgw_id").distinct().collect()]
    traps = [("2026-03-26 00:00:00.000", g, "Alarm") for g in gateways if g] + [("2026-03-31 12:00:00.000", g, "OK") for g in gateways[:2]]
    snmp = spark.createDataFrame(traps, "date string, object string, state string")
    table = incremental.OutageTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for day in ("2026-03-26", "2026-03-31"):
        table.process_day(snmp, day)
    s, day = LogStore(spark, store), "2026-03-30"
    whole = bandwidth.bandwidth_error_report(s["usrm_rx"], s["usrm_tx"], snmp).where(F.to_date("date") == day)
    assert whole.where("bw_real_error LIKE '%utage%' OR date_down IS NOT NULL").count() > 0
    assert rows_of_spark(bandwidth.bandwidth_error_report_job(spark, store, day, table.table())) == rows_of_spark(whole)


def test_scan_opens_only_partitions_with_the_days(spark):
    """Made-up traps; the one of the 2nd was written on the 4th."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(f"2026-03-{d:02d} 12:00:00.000", "A_U", "OK", f"2026-03-{p:02d}") for d, p in ((1, 1), (2, 2), (3, 3), (4, 4), (2, 4), (5, 5))]
    write = lambda rows: spark.createDataFrame(rows, "date string, object string, state string, day string").write.mode("append") \
        .partitionBy("day").parquet(f"{root}/gateway_snmp.parquet")
    write(rows[:5])
    for _ in range(2):
        index_log_days(spark, root, "gateway_snmp")
    write(rows[5:])                                       # not in the index, so it is always opened
    found = scan_log_days(spark, root, "gateway_snmp", "2026-03-02", "2026-03-03")
    assert found.count() == 2
    opened = {p.partition("day=")[2][:10] for p in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert opened == {"2026-03-02", "2026-03-04"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [NOT" in plan
    index_log_days(spark, root, "gateway_snmp")
    assert scan_log_days(spark, root, "gateway_snmp", "2026-03-05", "2026-03-06").count() == 1


def test_configuration_from_undated_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    channels = read_table(spark, data_root("sf0.01"), "channel_config")
    channels.write.option("sep", ";").option("header", "false").csv(f"{root}/{LOG_DIRECTORIES['channel_config']}")
    got = read_config(spark, root, "channel_config", fmt="csv")
    assert got.columns == columns_of("channel_config")
    assert rows_of_spark(got) == rows_of_spark(read_config(spark, data_root("sf0.01"), "channel_config"))
