"""Readers of the silver layer: the partitioned table and dated run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

VEHICLE_SILVER_SCHEMA = T.StructType(
    [
        T.StructField("unique_id", T.LongType()),
        T.StructField("collision_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("vehicle_year", T.LongType()),
        T.StructField("run_date", T.StringType()),
    ]
)

VEHICLE_QUARANTINE_SCHEMA = T.StructType(
    VEHICLE_SILVER_SCHEMA.fields[:5] + [T.StructField("dq_reasons", T.StringType()), T.StructField("run_date", T.StringType())]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def _missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_partitioned_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every ``run_date=<d>`` partition of a table as one frame.

    The explicit schema keeps ``run_date`` as text (inference would make it a
    date) and lets an empty or absent table read as zero rows.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_metrics_history(spark: SparkSession, path: str) -> DataFrame:
    """Read every dated metrics CSV under a metrics root as one table.

    Empty CSV fields read as NULL; ``run_date`` is taken from each report's
    own column, which equals its directory name.
    """
    try:
        return (
            spark.read.schema(METRICS_SCHEMA)
            .option("header", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .csv(path)
        )
    except AnalysisException as err:
        if _missing_path(err):
            return spark.createDataFrame([], METRICS_SCHEMA)
        raise
