"""Parquet and CSV sinks of the silver layer.

Each sink is a plain Spark writer with the overwrite semantics set per write,
so the session's own partition-overwrite setting never changes what a run
replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sievework.operators.metrics import validate_summary


def write_table(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Replace a whole table with (optionally Hive-partitioned) Parquet.

    This is a static overwrite: every partition the table held before, of any
    date, is removed, and zero rows leave the table empty. Rows are written by
    the tasks that produced them; a constant partition column is never used
    to repartition, since that would send every row to one task.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; all others are kept."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def run_directory(root: str, run_date: str) -> str:
    return f"{root.rstrip('/')}/run_date={run_date}"


def write_run_directory(df: DataFrame, root: str, run_date: str) -> None:
    """Replace one run's directory with unpartitioned Parquet, even when empty.

    ``run_date`` stays a stored column as well as the directory name, and the
    directories of other dates are kept.
    """
    df.write.mode("overwrite").parquet(run_directory(root, run_date))


def write_metrics_csv(report: DataFrame, root: str, run_date: str) -> None:
    """Replace a run's metrics directory with one headered CSV of the report.

    The report has a handful of rows, so it is written by a single task in
    its given order; NULL becomes an empty field.
    """
    validate_summary(report)
    (
        report.select("run_date", "metric", "value", "reason", "count")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(run_directory(root, run_date))
    )
