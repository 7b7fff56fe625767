"""What occurs together in crashes, as association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievework.functions.text import clean_text, coerce_integer
from sievework.sources.landing import Landing, resolve_latest

ITEM_COLUMNS = ("VEHICLE_TYPE", "PRE_CRASH", "POINT_OF_IMPACT", "CONTRIBUTING_FACTOR_1")


def association_rules(items: DataFrame, baskets: int, percent: int = 5) -> DataFrame:
    """``antecedent, consequent, crashes, confidence, lift`` for each item of each frequent set of two or more.

    ``items`` has one row per distinct ``basket, item``; ``baskets`` counts all baskets, those without items too. A
    set is frequent when at least ``percent`` of all baskets hold it. Rare items go before baskets are put together,
    so that a basket with very many items stays small: no more than ``100 / percent`` times the mean are frequent.
    """
    enough = lambda count: F.col(count) * 100 >= F.lit(baskets * percent)
    common = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(enough("n")).select("item")
    sets = items.join(common, "item").groupBy("basket").agg(F.collect_list("item").alias("items")).select("items").checkpoint()
    # The support is a share of the baskets that still hold something; a hair less keeps exact borders in.
    share = min(1.0, baskets * percent / 100 / max(1, sets.count()) * (1 - 1e-9))
    frequent = FPGrowth(itemsCol="items", minSupport=share).fit(sets).freqItemsets.where(enough("freq"))
    frequent = frequent.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = frequent.where(F.size("items") > 1).select(F.explode("items").alias("consequent"), "items", F.col("freq").alias("crashes"))
    rules = rules.select(F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "crashes")
    given = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("given"))
    alone = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("crashes") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "crashes", confidence.alias("confidence"), (confidence / (F.col("alone") / F.lit(baskets))).alias("lift")
    )


def crash_pattern_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle types, manoeuvres, impact points and factors that occur together in at least 5% of crashes."""
    landing = Landing.load(spark, tables_dir)
    lines = landing.file_frame(resolve_latest(landing, "vehicles", "full").file_id)
    value = lambda c: F.lower(clean_text(c))
    texts = F.array(*[F.when(value(c) != "", F.concat(F.lit(f"{c.lower()}="), value(c))) for c in ITEM_COLUMNS])
    typed = lines.select(coerce_integer(clean_text("COLLISION_ID")).alias("basket"), texts.alias("items")).where("basket is not null")
    items = typed.select("basket", F.explode("items").alias("item")).where("item is not null").distinct()
    return association_rules(items, typed.select("basket").distinct().count())
