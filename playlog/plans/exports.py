"""Publishing jobs: text exports of logs and reports, and search-index documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import wall_day
from playlog.plans.bandwidth import bandwidth_error_report
from playlog.plans.common import LogStore
from playlog.session import fresh_folder
from playlog.sources.convert import parquet_to_csv
from playlog.sources.sinks import read_report_csv, to_documents, write_report_csv


def parquet_to_csv_export_job(spark: SparkSession, root: str, table: str = "gateway_snmp") -> DataFrame:
    """Export a log table to ';'-separated text in a fresh folder; returns the lines written."""
    dst = fresh_folder(spark, f"{table}-export") + ".csv"
    return parquet_to_csv(spark, f"{root.rstrip('/')}/{table}.parquet", dst)


def report_csv_export_job(spark: SparkSession, root: str, mode: str = "error", single_file: bool = False) -> DataFrame:
    """Export the bandwidth error report of the first day to ``<name>/<day>/data``; returns the files read back."""
    s = LogStore(spark, root)
    report = bandwidth_error_report(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"])
    first = s["usrm_rx"].select(F.min(wall_day("date"))).first()[0]
    day = first.isoformat() if first is not None else "unknown"
    path = write_report_csv(report, fresh_folder(spark, "reports"), "bandwidth_error_report", day, mode, single_file)
    return read_report_csv(spark, path, report.schema)


def report_index_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The bandwidth error report as one search document per row."""
    s = LogStore(spark, root)
    return to_documents(bandwidth_error_report(s["usrm_rx"], s["usrm_tx"], s["gateway_snmp"]))
