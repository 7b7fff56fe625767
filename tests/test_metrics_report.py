import os

import pytest

from sievework.operators.metrics import REASON_SCHEMA, SUMMARY_SCHEMA, metrics_report
from sievework.session import fresh_root
from sievework.sinks.files import write_metrics_csv


def summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def test_summary_rows_then_reason_rows(spark):
    s = summary(spark, [("2025-11-04", "total_rows_read", 482), ("2025-11-04", "total_clean", 455)])
    r = spark.createDataFrame([("2025-11-04", "invalid_vehicle_year_range", 19), ("2025-11-04", "discard_missing_id", 8)], REASON_SCHEMA)
    out = [tuple(x) for x in metrics_report(s, r).collect()]
    assert out == [
        ("2025-11-04", "total_rows_read", 482, None, None),
        ("2025-11-04", "total_clean", 455, None, None),
        ("2025-11-04", "dq_reason_count", 19, "invalid_vehicle_year_range", 19),
        ("2025-11-04", "dq_reason_count", 8, "discard_missing_id", 8),
    ]


def test_no_reasons_or_empty_reasons(spark):
    s = summary(spark, [("2025-11-04", "total_rows_read", 482)])
    assert metrics_report(s, None).columns == ["run_date", "metric", "value", "reason", "count"]
    assert metrics_report(s, None).count() == 1
    assert metrics_report(s, spark.createDataFrame([], REASON_SCHEMA)).count() == 1


def test_summary_without_metric_columns_fails_before_writing(spark):
    bad = spark.createDataFrame([("2026-02-27",)], "run_date string")
    with pytest.raises(ValueError, match="metrics_summary must contain columns: run_date, metric, value"):
        metrics_report(bad)


def test_csv_replaces_run_directory(spark):
    root = fresh_root(spark, "test_metrics_csv")
    s = summary(spark, [("2026-02-27", "total_rows_read", 3)])
    r = spark.createDataFrame([("2026-02-27", "discard_missing_id", 1)], REASON_SCHEMA)
    write_metrics_csv(metrics_report(s, r), root, "2026-02-27")
    path = root.replace("file:", "") + "/run_date=2026-02-27"
    with open(os.path.join(path, "old.txt"), "w") as fh:
        fh.write("stale")
    write_metrics_csv(metrics_report(s, r), root, "2026-02-27")
    files = os.listdir(path)
    assert "old.txt" not in files
    csvs = [f for f in files if f.endswith(".csv")]
    assert len(csvs) == 1
    lines = open(os.path.join(path, csvs[0])).read().splitlines()
    assert lines == [
        "run_date,metric,value,reason,count",
        "2026-02-27,total_rows_read,3,,",
        "2026-02-27,dq_reason_count,1,discard_missing_id,1",
    ]
