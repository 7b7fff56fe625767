"""Incremental load of daily vehicle files into date-partitioned silver.

Each run loads only accepted daily files that no earlier successful run has
recorded in the ledger. A file's clean rows belong to the partition of its
arrival day (UTC). Because several files can share a day, a run rebuilds
each partition it touches from every recorded and new file of that day, and
replaces only those partitions. The ledger is appended only after the data
is committed, so a run that stops midway is simply repeated: it rebuilds the
same partitions from the same immutable files and neither loses nor repeats
a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sievework.operators.presets import VEHICLES
from sievework.operators.quality import route_clean, route_quarantine
from sievework.operators.validation import accepted_files, lines_of
from sievework.plans.silver import SilverLayout, file_quality
from sievework.session import fresh_root
from sievework.sinks.files import write_partitions
from sievework.sources.landing import Landing, with_file_run_date
from sievework.sources.silver import VEHICLE_SILVER_SCHEMA, read_partitioned_parquet

LEDGER_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("run_date", T.StringType())]
)


def _ledger_path(layout: SilverLayout) -> str:
    return f"{layout.root}/ledger/silver/{layout.dataset}/{layout.version}/daily"


def processed_files(spark: SparkSession, layout: SilverLayout) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_ledger_path(layout))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def load_daily_increment(landing: Landing, root: str, year: int = 2026, max_files: int | None = None) -> list[int]:
    """Load the next accepted daily files not yet in the ledger; returns their ids.

    ``max_files`` bounds how many new files one run takes, oldest first.
    """
    spark = landing.spark
    layout = SilverLayout(root, "vehicles", "v1")
    done = {r.file_id: r.run_date for r in processed_files(spark, layout).collect()}
    files = accepted_files(landing, VEHICLES, ("daily",))
    accepted = {f.file_id for f in files}
    new = [f for f in files if f.file_id not in done]
    if max_files is not None:
        new = new[:max_files]
    if not new:
        return []
    dates = spark.createDataFrame([(f.file_id,) for f in new], "file_id bigint")
    new_days = {r[0] for r in with_file_run_date(dates, landing.files).select("run_date").collect()}
    rebuild = [fid for fid, d in done.items() if d in new_days and fid in accepted] + [f.file_id for f in new]
    lines = with_file_run_date(lines_of(landing, "vehicles", rebuild), landing.files, "file_day")
    tagged = file_quality(lines, F.col("file_day"), year, keep=("file_id", "line_no", "file_day")).drop("file_day")
    write_partitions(route_clean(tagged).drop("file_id", "line_no"), layout.silver, ("run_date",))
    write_partitions(route_quarantine(tagged).drop("file_id", "line_no"), layout.quarantine, ("run_date",))
    entries = with_file_run_date(
        spark.createDataFrame([(f.file_id, f.file_name) for f in new], "file_id bigint, file_name string"), landing.files
    )
    entries.select("file_id", "file_name", "run_date").coalesce(1).write.mode("append").parquet(_ledger_path(layout))
    return [f.file_id for f in new]


def silver_vehicles_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver table after loading all daily files over several small runs."""
    landing = Landing.load(spark, tables_dir)
    root = fresh_root(spark, "silver_vehicles_incremental")
    while load_daily_increment(landing, root, max_files=2):
        pass
    return read_partitioned_parquet(spark, SilverLayout(root, "vehicles", "v1").silver, VEHICLE_SILVER_SCHEMA)

