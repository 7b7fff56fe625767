"""The landing zone: raw CSV exports and their data lines, held as tables.

A landing zone is three tables. ``landing_files`` lists every file that arrived
in a landing folder (one folder per dataset and variant) with its modification
time and header line. ``vehicle_rows`` and ``crash_rows`` hold the data lines
of those files, one row per line, each field kept exactly as text under the
upper-case name of its column, plus ``EXTRA_FIELDS`` for text past the
header's last field.

This module chooses which file a run reads and turns the lines of one file
into the all-text frame a CSV reader would give for it, bound to that file's
own header names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sievework.functions.text import map_null_tokens, utc_date

LINE_TABLES = {"vehicles": "vehicle_rows", "crashes": "crash_rows"}
POSITION_COLUMNS = ("file_id", "line_no")
SURPLUS_COLUMN = "EXTRA_FIELDS"


def is_csv_candidate(file_name) -> F.Column:
    """A file a run may read: name ends in ``.csv``, not hidden, not ``_``-prefixed."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return name.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


def header_names(header_line: str | None) -> list[str]:
    """Column names of a header line, in file order."""
    return [] if header_line is None else header_line.split(",")


@dataclass
class Landing:
    """Handle on the three landing tables."""

    spark: SparkSession
    files: DataFrame
    lines_by_dataset: dict[str, DataFrame]
    _meta: dict[int, Row] | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Landing":
        files = spark.read.parquet(f"{tables_dir}/landing_files.parquet")
        lines = {ds: spark.read.parquet(f"{tables_dir}/{t}.parquet") for ds, t in LINE_TABLES.items()}
        return cls(spark, files, lines)

    def lines(self, dataset: str) -> DataFrame:
        return self.lines_by_dataset[dataset]

    def data_columns(self, dataset: str) -> list[str]:
        """The upper-case field columns of a line table, in table order."""
        skip = set(POSITION_COLUMNS) | {SURPLUS_COLUMN}
        return [c for c in self.lines(dataset).columns if c not in skip]

    # File metadata is a listing: one small row per file, never data lines.
    def file_info(self, file_id: int) -> Row:
        if self._meta is None:
            self._meta = {r.file_id: r for r in self.files.collect()}
        if file_id not in self._meta:
            raise FileNotFoundError(f"No landing file with id {file_id}")
        return self._meta[file_id]

    def folder_files(self, dataset: str, variant: str | None = None) -> DataFrame:
        f = self.files.where(F.col("dataset") == dataset)
        if variant is not None:
            f = f.where(F.col("variant") == variant)
        return f

    def file_frame(self, file_id: int, keep_position: bool = False) -> DataFrame:
        """The lines of one file as the all-text frame a headered CSV read gives.

        Columns are the file's own header names, in header order, each field
        with the missing-value tokens mapped to NULL (before any trimming).
        A line with a surplus field value fails the read when it is evaluated;
        a bare trailing comma (an empty surplus field) passes.
        """
        info = self.file_info(file_id)
        lines = self.lines(info.dataset).where(F.col("file_id") == F.lit(file_id))
        available = {c.upper(): c for c in self.data_columns(info.dataset)}
        fields = []
        for name in header_names(info.header_line):
            source = available.get(name.upper())
            value = F.col(source) if source is not None else F.lit(None).cast("string")
            fields.append(map_null_tokens(value).alias(name))
        checked = lines
        if SURPLUS_COLUMN in lines.columns:
            surplus = F.col(SURPLUS_COLUMN)
            message = F.concat(
                F.lit(f"Surplus field values in {info.file_name} on line "), F.col("line_no").cast("string")
            )
            checked = lines.where(
                F.when(surplus.isNotNull() & (surplus != ""), F.raise_error(message)).otherwise(F.lit(True))
            )
        position = [F.col(c) for c in POSITION_COLUMNS] if keep_position else []
        return checked.select(*position, *fields)


def map_line_tokens(lines: DataFrame) -> DataFrame:
    """Lines with the missing-value tokens mapped to NULL in every field column.

    This is what the all-text reader does for each file; the position
    columns and the raw surplus text are kept as they are.
    """
    keep = set(POSITION_COLUMNS) | {SURPLUS_COLUMN}
    return lines.select(*[F.col(c) if c in keep else map_null_tokens(F.col(c)).alias(c) for c in lines.columns])


def csv_candidates(files: DataFrame) -> DataFrame:
    return files.where(is_csv_candidate("file_name"))


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Per (dataset, variant) folder, the CSV a run must read: the newest by time.

    Ties on modification time go to the file name that sorts first by code
    point. The date inside a name plays no part. Folders without a candidate
    get no row.
    """
    order = Window.partitionBy("dataset", "variant").orderBy(F.col("modified_at").desc(), F.col("file_name").asc())
    return (
        csv_candidates(files)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("dataset", "variant", "file_id", "file_name", "modified_at")
    )


def resolve_latest(landing: Landing, dataset: str, variant: str = "full") -> Row:
    """The file a run over ``dataset/variant`` reads; fails when there is none."""
    chosen = (
        latest_snapshot(landing.folder_files(dataset, variant))
        .select("file_id")
        .collect()
    )
    if not chosen:
        raise FileNotFoundError(f"No CSV found in {dataset}/{variant}")
    return landing.file_info(chosen[0].file_id)


def files_in_arrival_order(files: DataFrame) -> list[Row]:
    """File listing rows ordered by modification time, then file name."""
    return files.orderBy("modified_at", "file_name").collect()


def with_file_run_date(lines: DataFrame, files: DataFrame, name: str = "run_date") -> DataFrame:
    """Attach each line's file modification date (UTC, ISO text).

    The listing has one row per file, so it is broadcast to the lines.
    """
    dates = files.select("file_id", F.date_format(utc_date("modified_at"), "yyyy-MM-dd").alias(name))
    return lines.join(F.broadcast(dates), "file_id")
