"""Run metrics: route counts, reason counts and the aligned report.

Route and reason counts of one run come from a single global aggregate over
the tagged frame (partial counts per task, one final row), so no shuffle of
rows is ever needed. The per-group forms count many runs in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_METRICS = ("total_rows_read", "total_clean", "total_quarantine", "total_discard")
REASON_METRIC = "dq_reason_count"

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("run_date", T.StringType()), T.StructField("metric", T.StringType()), T.StructField("value", T.LongType())]
)
REASON_SCHEMA = T.StructType(
    [T.StructField("run_date", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("count", T.LongType())]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def _route_counts():
    r = F.col("route")
    return [
        F.count(F.lit(1)).alias("total_rows_read"),
        F.count_if(r == "clean").alias("total_clean"),
        F.count_if(r == "quarantine").alias("total_quarantine"),
        F.count_if(r == "discard").alias("total_discard"),
    ]


def _reason_parts():
    return F.array_distinct(F.split(F.col("dq_reasons"), ";"))


def metrics_summary(tagged: DataFrame, run_date: str) -> DataFrame:
    """Four rows, zeros included: rows read, clean, quarantined and discarded."""
    counts = tagged.agg(*_route_counts()).withColumn("run_date", F.lit(run_date))
    return counts.unpivot(["run_date"], list(SUMMARY_METRICS), "metric", "value").select(
        "run_date", "metric", F.col("value").cast("bigint").alias("value")
    )


def metrics_summary_by(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """The four route counts per group (for instance per file), as metric rows."""
    counts = tagged.groupBy(*keys).agg(*_route_counts())
    return counts.unpivot(keys, list(SUMMARY_METRICS), "metric", "value").withColumn(
        "value", F.col("value").cast("bigint")
    )


def reason_counts_by(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and reason, how many rejected rows carry it (once per row)."""
    return (
        tagged.where(F.col("route") != "clean")
        .select(*keys, F.explode(_reason_parts()).alias("reason"))
        .groupBy(*keys, "reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def metrics_by_reason(tagged: DataFrame, run_date: str) -> DataFrame:
    """Reason counts of one run, by count descending, ties by reason."""
    return (
        reason_counts_by(tagged, [])
        .select(F.lit(run_date).alias("run_date"), "reason", "count")
        .orderBy(F.col("count").desc(), F.col("reason").asc())
    )


def run_metrics(tagged: DataFrame, reasons: tuple[str, ...]) -> dict[str, int]:
    """All metrics of one run from one global aggregate, collected as numbers.

    ``reasons`` lists every reason code the rules can emit; each is counted
    over rejected rows. Returns a dict of metric name to count.
    """
    parts = _reason_parts()
    rejected = F.col("route") != "clean"
    aggs = _route_counts() + [
        F.count_if(rejected & F.array_contains(parts, F.lit(r))).alias(f"reason::{r}") for r in reasons
    ]
    row = tagged.agg(*aggs).collect()[0]
    return row.asDict()


def report_rows(metrics: dict[str, int], run_date: str) -> list[tuple]:
    """Report rows of one run: four summary rows, then reasons by count."""
    rows = [(run_date, m, int(metrics[m]), None, None) for m in SUMMARY_METRICS]
    reasons = [(k.split("::", 1)[1], int(v)) for k, v in metrics.items() if k.startswith("reason::") and v]
    reasons.sort(key=lambda rc: (-rc[1], rc[0]))
    rows += [(run_date, REASON_METRIC, c, r, c) for r, c in reasons]
    return rows


def report_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def validate_summary(summary: DataFrame) -> None:
    needed = ("run_date", "metric", "value")
    if any(c not in summary.columns for c in needed):
        raise ValueError("metrics_summary must contain columns: run_date, metric, value")


def metrics_report(summary: DataFrame, by_reason: DataFrame | None = None) -> DataFrame:
    """Summary rows, then per-reason rows, aligned to five columns (UNION ALL).

    Summary rows keep their order and get NULL ``reason`` and ``count`` unless
    they carry them; other summary columns are dropped. Reason rows get
    ``metric = 'dq_reason_count'`` and ``value = count``. ``by_reason`` may be
    ``None`` or empty. Row order is kept through an explicit sequence column.
    """
    validate_summary(summary)

    def col_or_null(df: DataFrame, name: str, dtype: str):
        return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)

    head = summary.select(
        F.lit(0).alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("run_date").cast("string").alias("run_date"),
        F.col("metric").cast("string").alias("metric"),
        F.col("value").cast("bigint").alias("value"),
        col_or_null(summary, "reason", "string").alias("reason"),
        col_or_null(summary, "count", "bigint").alias("count"),
    )
    parts = [head]
    if by_reason is not None:
        parts.append(
            by_reason.select(
                F.lit(1).alias("_part"),
                F.monotonically_increasing_id().alias("_seq"),
                F.col("run_date").cast("string").alias("run_date"),
                F.lit(REASON_METRIC).alias("metric"),
                F.col("count").cast("bigint").alias("value"),
                F.col("reason").cast("string").alias("reason"),
                F.col("count").cast("bigint").alias("count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_part", "_seq").select("run_date", "metric", "value", "reason", "count")
