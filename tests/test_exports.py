import json
import os
import tempfile

import pytest

from playlog.plans import bandwidth, exports, exports_sql
from tests.compare import assert_same, rows_of_spark


def test_parquet_export_matches_reference_sql(spark, root):
    assert_same(exports.parquet_to_csv_export_job(spark, root), root, exports_sql.PARQUET_TO_CSV_EXPORT_SQL)


def test_report_csv_export_equals_report(spark, root):
    got = exports.report_csv_export_job(spark, root)
    from playlog.plans import bandwidth_sql
    assert_same(got, root, bandwidth_sql.BANDWIDTH_ERROR_REPORT_SQL)


def test_documents_parse_back_to_rows(spark, root):
    report = bandwidth.bandwidth_error_report_job(spark, root)
    docs = exports.report_index_documents_job(spark, root).collect()
    rows = report.collect()
    assert len(docs) == len(rows)
    parsed = [json.loads(d.doc) for d in docs]
    assert all(list(p) == report.columns for p in parsed)
    assert any(p["date_down"] is None for p in parsed)

    def norm(r):
        return tuple(v.isoformat(timespec="seconds") if hasattr(v, "isoformat") else v for v in r)
    assert sorted(map(norm, rows), key=str) == sorted((tuple(p.values()) for p in parsed), key=str)


def _published(spark, folder, report):
    """Checks that all parts of a published report are whole."""
    lines = [json.loads(r.value) for r in spark.read.text(f"{folder}/documents").collect()]
    documents = [x for x in lines if "index" not in x]
    assert len(documents) == len(lines) / 2 == report.count() > 0
    types = json.loads(spark.read.text(f"{folder}/mapping").first().value)["mappings"]["properties"]
    assert types["date"] == {"type": "date"} and types["bitrate_rx"] == {"type": "long"}
    assert all(set(d) == set(types) for d in documents)
    assert rows_of_spark(spark.read.parquet(f"{folder}/rows")) == rows_of_spark(report)
