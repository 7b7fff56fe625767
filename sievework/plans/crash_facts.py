"""The gold crash table: one row per crash with its clean vehicles nested, kept by crash year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievework.functions.text import coerce_integer, normalize_time, parse_crash_date
from sievework.plans.gold_reports import latest_crashes
from sievework.plans.silver import quality_latest
from sievework.session import fresh_root
from sievework.sinks.files import write_table
from sievework.sources.landing import Landing

VEHICLE = T.StructType().add("unique_id", "long").add("vehicle_type", "string").add("vehicle_make", "string").add("vehicle_year", "long")
CRASH_FACTS = (
    T.StructType().add("collision_id", "string").add("crash_date", "date").add("crash_year", "integer").add("crash_time", "string")
    .add("borough", "string").add("persons_injured", "long").add("persons_killed", "long").add("vehicles", T.ArrayType(VEHICLE))
)


def build_crash_facts(landing: Landing) -> DataFrame:
    """One row per crash of the newest crashes export, with the distinct clean vehicles of the newest run in order.

    Vehicles whose collision id names no crash are left out before any list is made, so a placeholder id that many
    lines share gathers none.
    """
    columns = ("CRASH_DATE", "CRASH_TIME", "BOROUGH", "NUMBER_OF_PERSONS_INJURED", "NUMBER_OF_PERSONS_KILLED")
    day = parse_crash_date("CRASH_DATE")
    crashes = latest_crashes(landing, columns).select(
        F.col("COLLISION_ID").alias("collision_id"), day.alias("crash_date"), F.year(day).alias("crash_year"), normalize_time("CRASH_TIME").alias("crash_time"),
        F.upper("BOROUGH").alias("borough"), coerce_integer("NUMBER_OF_PERSONS_INJURED").alias("persons_injured"), coerce_integer("NUMBER_OF_PERSONS_KILLED").alias("persons_killed"),
    )
    clean = quality_latest(landing).clean.select("collision_id", *VEHICLE.names).distinct().join(crashes.select("collision_id"), "collision_id", "left_semi")
    nested = clean.groupBy("collision_id").agg(F.sort_array(F.collect_list(F.struct(*VEHICLE.names))).alias("vehicles"))
    none = F.array().cast(CRASH_FACTS["vehicles"].dataType)
    return crashes.join(nested, "collision_id", "left").withColumn("vehicles", F.coalesce("vehicles", none))


def publish_crash_facts(facts: DataFrame, table: str, year: int | None = None) -> None:
    """Write the table by crash year: all of it, or only ``year``, whose rows alone are replaced, even by none."""
    if year is None:
        write_table(facts, table, ("crash_year",))
    else:
        facts.where(F.col("crash_year") == year).drop("crash_year").write.mode("overwrite").parquet(f"{table.rstrip('/')}/crash_year={year}")


def read_crash_facts(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(CRASH_FACTS).parquet(table).select(*CRASH_FACTS.names)


def gold_crash_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all years and return the whole table."""
    table = f"{fresh_root(spark, 'gold_crash_facts')}/crashes"
    publish_crash_facts(build_crash_facts(Landing.load(spark, tables_dir)), table)
    return read_crash_facts(spark, table)
