"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.session import fresh_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This runs the plan once, cuts the lineage and survives a lost executor.
    """
    path = fresh_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 1 << 20) -> DataFrame:
    """Hint a broadcast for a stored table of a few narrow columns that has few enough rows; else leave the join to Spark."""
    return F.broadcast(df) if df.count() <= most_rows else df
