"""Silver jobs and run-level reports over the landing tables.

Every public function here takes ``(spark, tables_dir)``: the folder holding
the landing tables. Jobs that write do so under a fresh storage root in the
session's shared checkpoint folder and return what the job reports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievework.functions.text import utc_date
from sievework.operators.metrics import (
    REASON_SCHEMA,
    REPORT_SCHEMA,
    SUMMARY_SCHEMA,
    metrics_by_reason,
    metrics_report as align_report,
    metrics_summary,
    reason_counts_by,
    report_rows,
    run_metrics,
)
from sievework.operators.presets import VEHICLE_RULES, VEHICLES
from sievework.operators.quality import possible_reasons, route_clean, route_quarantine, tag_reasons
from sievework.operators.validation import accepted_files, lines_of, validate_files
from sievework.plans.silver import SilverLayout, dispatch, file_quality, quality_latest, run_silver, typed_latest
from sievework.session import fresh_root
from sievework.sinks.files import write_metrics_csv, write_partitions
from sievework.sources.landing import Landing, latest_snapshot as choose_latest, with_file_run_date
from sievework.sources.silver import (
    VEHICLE_QUARANTINE_SCHEMA,
    VEHICLE_SILVER_SCHEMA,
    read_metrics_history,
    read_partitioned_parquet,
)

log = logging.getLogger(__name__)

RUN_DATE = "2026-02-27"
YEAR = 2026


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder, the CSV export a run must read."""
    return choose_latest(Landing.load(spark, tables_dir).files)


def bronze_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicles landing file checked against the read rules and contract."""
    v = validate_files(Landing.load(spark, tables_dir), VEHICLES)
    return v.select("file_id", "file_name", "is_csv", "missing_columns", "surplus_lines", "lines", "accepted")


def vehicle_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest full vehicles export, contract-checked, trimmed and typed."""
    return typed_latest(Landing.load(spark, tables_dir))


def vehicle_quality_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vehicle rows with their ordered reasons, run date and route."""
    return quality_latest(Landing.load(spark, tables_dir), RUN_DATE, YEAR).tagged


def vehicle_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, clean, quarantined and discarded for one run, as four rows."""
    return metrics_summary(quality_latest(Landing.load(spark, tables_dir), RUN_DATE, YEAR).tagged, RUN_DATE)


def vehicle_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason for one run, by count descending."""
    return metrics_by_reason(quality_latest(Landing.load(spark, tables_dir), RUN_DATE, YEAR).tagged, RUN_DATE)


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run's aligned report, written as a headered CSV and returned.

    The route and reason counts come from one aggregate over the run; the
    report is then aligned from its summary and reason parts.
    """
    landing = Landing.load(spark, tables_dir)
    tagged = quality_latest(landing, RUN_DATE, YEAR).tagged
    rows = report_rows(run_metrics(tagged, possible_reasons(VEHICLE_RULES)), RUN_DATE)
    summary = spark.createDataFrame([r[:3] for r in rows if r[3] is None], SUMMARY_SCHEMA)
    reasons = spark.createDataFrame([(r[0], r[3], r[4]) for r in rows if r[3] is not None], REASON_SCHEMA)
    report = align_report(summary, reasons)
    layout = SilverLayout(fresh_root(spark, "metrics_report"), "vehicles", "v1")
    write_metrics_csv(report, layout.metrics, RUN_DATE)
    return report


def silver_vehicles_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to silver for the newest vehicles export; returns the report."""
    root = fresh_root(spark, "silver_vehicles_run")
    return run_silver(Landing.load(spark, tables_dir), root, run_date=RUN_DATE, year=YEAR)


def silver_vehicles_dry_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report the vehicles job would publish, with nothing written."""
    return run_silver(Landing.load(spark, tables_dir), "", run_date=RUN_DATE, year=YEAR, dry_run=True)


def silver_run_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vehicles/v1 run request handled by the dispatching entry point."""
    root = fresh_root(spark, "silver_run_dispatch")
    return dispatch(Landing.load(spark, tables_dir), root, run_date=RUN_DATE, year=YEAR)


def silver_crashes_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same engine over the newest crashes export, with the crash contract."""
    root = fresh_root(spark, "silver_crashes_run")
    return run_silver(Landing.load(spark, tables_dir), root, "crashes", "v1", run_date=RUN_DATE, year=YEAR)


def silver_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs, then the silver table read across all run_date partitions.

    Each run replaces the whole table, so only the second run's rows remain.
    """
    landing = Landing.load(spark, tables_dir)
    root = fresh_root(spark, "silver_table_scan")
    run_silver(landing, root, run_date="2026-02-26", year=YEAR)
    run_silver(landing, root, run_date=RUN_DATE, year=YEAR)
    return read_partitioned_parquet(spark, SilverLayout(root, "vehicles", "v1").silver, VEHICLE_SILVER_SCHEMA)


def silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rows of the silver vehicles table, in no set order."""
    landing = Landing.load(spark, tables_dir)
    root = fresh_root(spark, "silver_preview")
    run_silver(landing, root, run_date=RUN_DATE, year=YEAR)
    return read_partitioned_parquet(spark, SilverLayout(root, "vehicles", "v1").silver, VEHICLE_SILVER_SCHEMA).limit(10)


def backfill(landing: Landing, root: str, year: int = YEAR) -> tuple[DataFrame, list[int]]:
    """Replay the vehicles job over every accepted full export in arrival order.

    Each file is one run dated by its modification day (UTC). Rejected files
    are skipped and returned by id; they never stop the backfill. Afterwards
    silver holds the last run only, while quarantine and metrics keep one
    directory per run date.
    """
    spark = landing.spark
    checks = validate_files(landing, VEHICLES).where(F.col("variant") == "full")
    listing = checks.select(
        "file_id", "file_name", "accepted", F.date_format(utc_date("modified_at"), "yyyy-MM-dd").alias("day"), "modified_at"
    ).orderBy("modified_at", "file_name").collect()
    rows, rejected = [], []
    for f in listing:
        if not f.accepted:
            rejected.append(f.file_id)
            log.warning("backfill skips rejected file %s (%s)", f.file_id, f.file_name)
            continue
        report = run_silver(landing, root, run_date=f.day, year=year, file_id=f.file_id)
        rows += [(f.file_id, *r) for r in report.collect()]
    schema = T.StructType([T.StructField("file_id", T.LongType())] + list(REPORT_SCHEMA.fields))
    return spark.createDataFrame(rows, schema), rejected


def silver_vehicles_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted full export replayed as one run; the runs' reports."""
    out, _ = backfill(Landing.load(spark, tables_dir), fresh_root(spark, "silver_vehicles_backfill"))
    return out


def metrics_history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A backfill, then every dated metrics report read back as one table."""
    root = fresh_root(spark, "metrics_history_scan")
    backfill(Landing.load(spark, tables_dir), root)
    return read_metrics_history(spark, SilverLayout(root, "vehicles", "v1").metrics)


def _accepted_tagged(landing: Landing, variants: tuple[str, ...] | None, dated: bool) -> tuple[DataFrame, list]:
    files = accepted_files(landing, VEHICLES, variants)
    lines = lines_of(landing, "vehicles", [f.file_id for f in files])
    if dated:
        lines = with_file_run_date(lines, landing.files, "file_day")
        tagged = file_quality(lines, F.col("file_day"), YEAR, keep=("file_id", "line_no", "file_day")).drop("file_day")
    else:
        tagged = file_quality(lines, RUN_DATE, YEAR)
    return tagged, files


def quality_drift_between_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine and discard rates per full export and the change between them.

    All exports are tagged and counted in one pass instead of one job each;
    the counts equal those of the backfill's runs.
    """
    landing = Landing.load(spark, tables_dir)
    tagged, files = _accepted_tagged(landing, ("full",), dated=True)
    counts = tagged.groupBy("file_id", "run_date").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("route") == "quarantine").alias("q"),
        F.count_if(F.col("route") == "discard").alias("d"),
    )
    meta = spark.createDataFrame(
        [(f.file_id, f.file_name, f.modified_at) for f in files], "file_id bigint, file_name string, modified_at timestamp"
    )
    runs = meta.join(counts, "file_id", "left")

    def rate(c: str) -> F.Column:
        return F.when(F.col("rows_read") > 0, F.col(c) / F.col("rows_read"))

    order = Window.orderBy("modified_at", "file_name")
    out = runs.select(
        "file_id",
        F.coalesce("run_date", F.date_format(utc_date("modified_at"), "yyyy-MM-dd")).alias("run_date"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        rate("q").alias("quarantine_rate"),
        rate("d").alias("discard_rate"),
        "modified_at",
        "file_name",
    )
    return out.withColumn(
        "quarantine_rate_change", F.col("quarantine_rate") - F.lag("quarantine_rate").over(order)
    ).select("file_id", "run_date", "rows_read", "quarantine_rate", "discard_rate", "quarantine_rate_change")


def quarantine_history_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of every full export written per run date, read back and counted.

    The quarantined rows of all exports are written in one job, each into its
    own run_date directory; directories of other dates are left alone.
    """
    landing = Landing.load(spark, tables_dir)
    tagged, _ = _accepted_tagged(landing, ("full",), dated=True)
    layout = SilverLayout(fresh_root(spark, "quarantine_history_reasons"), "vehicles", "v1")
    write_partitions(route_quarantine(tagged).drop("file_id", "line_no"), layout.quarantine, ("run_date",))
    history = read_partitioned_parquet(spark, layout.quarantine, VEHICLE_QUARANTINE_SCHEMA)
    return (
        history.select("run_date", F.explode(F.array_distinct(F.split("dq_reasons", ";"))).alias("reason"))
        .groupBy("run_date", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quarantine_release(spark: SparkSession, tables_dir: str, new_year: int = 2027, release_date: str = "2027-01-05") -> DataFrame:
    """Quarantined rows re-checked under a later current year; those now passing."""
    q = quality_latest(Landing.load(spark, tables_dir), RUN_DATE, YEAR).quarantine
    typed = q.drop("dq_reasons", "run_date")
    rechecked = tag_reasons(typed, VEHICLE_RULES, release_date, new_year)
    return route_clean(rechecked).select(*VEHICLES.targets, "run_date")


def reason_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason counts of every accepted vehicles file, all tagged in one pass."""
    tagged, _ = _accepted_tagged(Landing.load(spark, tables_dir), None, dated=False)
    return reason_counts_by(tagged, ["file_id"])


def file_quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose quarantine rate stands far from the other files of their variant.

    For each file the mean and population deviation of the *other* files are
    put together from those of the files before and after it, so no pairs are
    formed and no nearly equal sums are subtracted.
    The deviation is zero exactly when all other rates are equal, which is
    decided from the counts of distinct rates rather than from rounding.
    """
    tagged, files = _accepted_tagged(Landing.load(spark, tables_dir), None, dated=False)
    rates = tagged.groupBy("file_id").agg(
        (F.count_if(F.col("route") == "quarantine") / F.count(F.lit(1))).alias("rate")
    )
    meta = spark.createDataFrame([(f.file_id, f.variant) for f in files], "file_id bigint, variant string")
    r = meta.join(rates, "file_id")
    by_variant = Window.partitionBy("variant")
    by_rate = Window.partitionBy("variant", "rate")
    sides = [by_variant.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("file_id"), F.desc("file_id"))]
    r = r.select(
        "*",
        *[F.count("rate").over(side).alias(f"n{k}") for k, side in enumerate(sides)],
        *[F.coalesce(F.avg("rate").over(side), F.lit(0.0)).alias(f"mean{k}") for k, side in enumerate(sides)],
        *[F.coalesce(F.var_pop("rate").over(side), F.lit(0.0)).alias(f"var{k}") for k, side in enumerate(sides)],
        F.count(F.lit(1)).over(by_rate).alias("same_rate"),
        F.size(F.collect_set("rate").over(by_variant)).alias("distinct_rates"),
    )
    others = F.col("n0") + F.col("n1")
    share0, share1 = (F.col(n) / F.nullif(others, F.lit(0)) for n in ("n0", "n1"))
    mean = share0 * F.col("mean0") + share1 * F.col("mean1")
    apart = F.col("mean0") - F.col("mean1")
    var = share0 * F.col("var0") + share1 * F.col("var1") + share0 * share1 * apart * apart
    all_equal = (F.col("distinct_rates") == 1) | ((F.col("distinct_rates") == 2) & (F.col("same_rate") == 1))
    z = F.when((others >= 2) & ~all_equal, (F.col("rate") - mean) / F.nullif(F.sqrt(var), F.lit(0.0)))
    out = r.select("file_id", "variant", "rate", z.alias("z"))
    return out.withColumn("outlier", F.coalesce(F.abs("z") > 3, F.lit(False)))

