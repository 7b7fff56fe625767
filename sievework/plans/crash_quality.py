"""Data quality of crash lines by place and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievework.functions.text import month_start
from sievework.operators.presets import CRASH_RULES, CRASHES
from sievework.operators.quality import QUARANTINE
from sievework.plans.silver import quality_latest
from sievework.sources.landing import Landing


def crash_quality_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district and month, the share of crash lines that the silver run quarantines for an invalid date or time."""
    tagged = quality_latest(Landing.load(spark, tables_dir), contract=CRASHES, rules=CRASH_RULES).tagged
    groups = tagged.groupBy(F.upper("borough").alias("borough"), month_start("crash_date").alias("month"))
    counted = groups.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("route") == QUARANTINE).alias("quarantined_lines"))
    return counted.withColumn("quarantine_rate", F.col("quarantined_lines") / F.col("lines"))
