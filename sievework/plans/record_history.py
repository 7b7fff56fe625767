"""How vehicle records change from export to export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievework.operators.contract import apply_contract
from sievework.operators.presets import VEHICLES
from sievework.operators.validation import accepted_files, lines_of
from sievework.sources.landing import Landing

STATE = ("collision_id", "vehicle_type", "vehicle_make", "vehicle_year")


def record_versions(rows: DataFrame) -> DataFrame:
    """``unique_id, version``, the record's values, ``changed_columns`` and ``file_ids``: each distinct state of each id.

    ``rows`` has ``unique_id``, the STATE columns, ``modified_at, file_name, file_id`` and ``line_no``. Versions count from 1 in
    order of first appearance; a return to an earlier state adds no version. Repeated lines combine before the
    shuffle, so only distinct states are ordered.
    """
    seen = rows.where("unique_id is not null").groupBy("unique_id", *STATE).agg(
        F.min(F.struct("modified_at", "file_name", "file_id", "line_no")).alias("first"), F.sort_array(F.collect_set("file_id")).alias("file_ids")
    )
    order = Window.partitionBy("unique_id").orderBy("first")
    before = seen.select("*", F.row_number().over(order).cast("int").alias("version"), F.lag(F.struct(*STATE)).over(order).alias("before"))
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in STATE]), lambda c: c.isNotNull())
    return before.select("unique_id", "version", *STATE, F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "file_ids")


def vehicle_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each vehicle record in the accepted exports, with the files that hold it."""
    landing = Landing.load(spark, tables_dir)
    files = accepted_files(landing, VEHICLES)
    lines = lines_of(landing, "vehicles", [f.file_id for f in files])
    typed = apply_contract(lines, VEHICLES, keep=("file_id", "line_no"), map_tokens=True)
    return record_versions(typed.join(landing.files.select("file_id", "file_name", "modified_at"), "file_id"))
