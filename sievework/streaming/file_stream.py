"""Structured Streaming over a landing folder where export files keep arriving.

Each landing file arrives as one Parquet file of its data lines (the line
table's columns). The file source takes one file per micro-batch, oldest
modification time first (all new files at once where their order is in the
rows), and records what it has taken in the query's
checkpoint, so a stopped query restarted on the same checkpoint neither
loses nor repeats a file.

Every batch handler writes its outputs under ``batch=<id>`` directories with
overwrite, so a batch that is replayed after a failure replaces its own
earlier, partial output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sievework.functions.text import parse_crash_date, utc_date
from sievework.operators.contract import apply_contract
from sievework.operators.metrics import metrics_summary_by
from sievework.operators.presets import VEHICLE_RULES, VEHICLES
from sievework.operators.quality import route_clean, route_quarantine, tag_reasons
from sievework.operators.validation import rejection_reasons, validate

ROUTED_COLUMNS = ["file_id", *VEHICLES.targets, "dq_reasons", "route"]


@dataclass(frozen=True)
class StreamLayout:
    """Sinks and checkpoints of the landing streams under one storage root."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def routed(self) -> str:
        return f"{self.root}/stream/vehicles/routed"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/vehicles/v1_stream"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver_quarantine/vehicles/v1_stream"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected/vehicles"

    @property
    def dedup_state(self) -> str:
        return f"{self.root}/state/vehicles/first_arrival"

    @property
    def day_counts(self) -> str:
        return f"{self.root}/stream/vehicles/crash_day_counts"

    @property
    def watermarks(self) -> str:
        return f"{self.root}/stream/vehicles/crash_day_watermarks"


def run_file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, checkpoint: str, handler) -> None:
    """Process every file now in ``landing_dir``, one per micro-batch, then stop."""
    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(landing_dir)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything the batches wrote under ``path``, without the batch column."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def batch_verdicts(files: DataFrame, batch: DataFrame) -> list:
    """Validation rows of the files that arrived in a batch (one small job)."""
    cols = ["file_id", "file_name", "accepted", "is_csv", "missing_columns", "surplus_lines", "lines", "modified_at"]
    day = F.date_format(utc_date("modified_at"), "yyyy-MM-dd").alias("day")
    return validate(files, batch, VEHICLES).where(F.col("lines") > 0).select(*cols, day).collect()


def _per_file(rows: list, value, dtype: str) -> F.Column:
    """A column giving each listed file's value, chosen by file id."""
    out = None
    for r in rows:
        out = (F.when if out is None else out.when)(F.col("file_id") == F.lit(r.file_id), F.lit(value(r)))
    return (out if out is not None else F.lit(None)).cast(dtype)


def route_file_batch(files: DataFrame, layout: StreamLayout, year: int = 2026):
    """Batch handler: validate each arrived file, then type, tag and route its rows.

    Rejected files go whole to the rejected-files log with their reasons.
    Accepted files are typed by header name and tagged with the file's
    arrival day as run date; clean and quarantined rows go to their sinks
    and every routed row to the routed table. Discards are never written to
    the silver sinks.
    """
    spark = files.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts = batch_verdicts(files, batch)
        schema = "file_id bigint, file_name string, is_csv boolean, missing_columns array<string>, surplus_lines bigint"
        rejected = spark.createDataFrame(
            [(r.file_id, r.file_name, r.is_csv, r.missing_columns, r.surplus_lines) for r in verdicts if not r.accepted], schema
        )
        rejected.select("file_id", "file_name", rejection_reasons().alias("reasons")).coalesce(1).write.mode("overwrite").parquet(
            _batch_dir(layout.rejected, batch_id)
        )
        ok = [r for r in verdicts if r.accepted]
        day = _per_file(ok, lambda r: r.day, "string")
        lines = batch.where(F.col("file_id").isin(*[r.file_id for r in ok]) if ok else F.lit(False))
        typed = apply_contract(lines.withColumn("file_day", day), VEHICLES, keep=("file_id", "line_no", "file_day"), map_tokens=True)
        tagged = tag_reasons(typed, VEHICLE_RULES, F.col("file_day"), year).drop("file_day").persist()
        tagged.select(*ROUTED_COLUMNS).write.mode("overwrite").parquet(_batch_dir(layout.routed, batch_id))
        route_clean(tagged).drop("file_id", "line_no").write.mode("overwrite").partitionBy("run_date").parquet(
            _batch_dir(layout.silver, batch_id)
        )
        route_quarantine(tagged).drop("file_id", "line_no").write.mode("overwrite").partitionBy("run_date").parquet(
            _batch_dir(layout.quarantine, batch_id)
        )
        tagged.unpersist()

    return handle


ROUTED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("unique_id", T.LongType()),
        T.StructField("collision_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("vehicle_year", T.LongType()),
        T.StructField("dq_reasons", T.StringType()),
        T.StructField("route", T.StringType()),
    ]
)


def routed_rows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return read_batches(spark, layout.routed, ROUTED_SCHEMA)


def stream_metrics(spark: SparkSession, layout: StreamLayout, files: DataFrame) -> DataFrame:
    """Per streamed file, its four route counts and running totals in arrival order."""
    routed = routed_rows(spark, layout)
    per_file = metrics_summary_by(routed, ["file_id"])
    order = files.select("file_id", "modified_at", "file_name")
    running = Window.partitionBy("metric").orderBy("modified_at", "file_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        per_file.join(order, "file_id")
        .withColumn("running_value", F.sum("value").over(running))
        .select("file_id", "metric", "value", F.col("running_value").cast("bigint"))
    )


DEDUP_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.LongType()),
        T.StructField("arrival", T.StructType([T.StructField("t", T.TimestampType()), T.StructField("n", T.StringType())])),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("collision_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("vehicle_year", T.LongType()),
    ]
)


def run_first_arrival_stream(
    spark: SparkSession, landing_dir: str, schema: T.StructType, accepted: DataFrame, layout: StreamLayout, checkpoint: str
) -> None:
    """Keep, per unique_id, its first row in arrival order, in Spark's state store.

    ``accepted`` lists the accepted files with their arrival order (file
    modification time and name); arriving lines of other files are dropped by
    the stream-static join. A streaming aggregation keeps the minimum of
    (arrival, line number, row) per unique_id in the checkpointed state
    store, so it survives restarts; each micro-batch writes the ids it
    updated under its batch id, and the first arrival is the minimum of all
    updates of an id. A minimum doesn't depend on which files come together,
    so a micro-batch takes every new file, and many tasks share the work.
    """
    order = accepted.select("file_id", F.struct(F.col("modified_at").alias("t"), F.col("file_name").alias("n")).alias("arrival"))
    lines = spark.readStream.schema(schema).parquet(landing_dir)
    typed = apply_contract(lines.join(F.broadcast(order), "file_id"), VEHICLES, keep=("file_id", "line_no", "arrival"), map_tokens=True)
    rest = [c for c in DEDUP_SCHEMA.fieldNames() if c != "unique_id"]
    firsts = (
        typed.where(F.col("unique_id").isNotNull())
        .groupBy("unique_id")
        .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_v"))
        .select("unique_id", "_v.*")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(layout.dedup_state, batch_id))

    query = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def first_arrivals(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The first arrival of every unique_id, from the updates the stream wrote."""
    updates = read_batches(spark, layout.dedup_state, DEDUP_SCHEMA)
    rest = [c for c in DEDUP_SCHEMA.fieldNames() if c != "unique_id"]
    best = updates.groupBy("unique_id").agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_v")).select("unique_id", "_v.*")
    return best.select("unique_id", "file_id", "line_no", *VEHICLES.targets[1:])


COUNT_SCHEMA = T.StructType(
    [T.StructField("crash_date", T.DateType()), T.StructField("lines", T.LongType()), T.StructField("late_lines", T.LongType())]
)
MARK_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_day", T.DateType())])


def crash_day_batch(spark: SparkSession, layout: StreamLayout, delay_days: int = 14):
    """Batch handler: event-time counts per crash day behind a watermark.

    Before each batch the watermark is the latest crash day seen in earlier
    batches minus ``delay_days``; lines with an earlier crash day are late
    and counted apart. Unparsed crash days are ignored. The latest day of
    each batch is logged under its batch id, which is how the watermark
    survives a restart.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = read_batches(spark, layout.watermarks, MARK_SCHEMA)
        seen = marks.where(F.col("batch_id") < batch_id).agg(F.max("max_day")).collect()[0][0]
        days = batch.select(parse_crash_date("CRASH_DATE").alias("crash_date")).where(F.col("crash_date").isNotNull())
        if seen is None:
            late = F.lit(False)
        else:
            late = F.col("crash_date") < F.date_sub(F.lit(seen), delay_days)
        counts = days.groupBy("crash_date").agg(
            F.count_if(~late).alias("lines"), F.count_if(late).alias("late_lines")
        )
        counts.write.mode("overwrite").parquet(_batch_dir(layout.day_counts, batch_id))
        days.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), F.max("crash_date").alias("max_day")).write.mode(
            "overwrite"
        ).parquet(_batch_dir(layout.watermarks, batch_id))

    return handle


def crash_day_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    counts = read_batches(spark, layout.day_counts, COUNT_SCHEMA)
    return counts.groupBy("crash_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("late_lines").cast("bigint").alias("late_lines")
    )

