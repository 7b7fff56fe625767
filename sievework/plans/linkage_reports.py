"""Entity resolution, spelling clusters, sketches, sampling and learned fills.

Every public function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievework.functions.text import clean_text, spelling_key, trim_whitespace
from sievework.operators.contract import apply_contract
from sievework.operators.graph import connected_components
from sievework.operators.joins import skew_safe_left_lookup
from sievework.operators.learn import fit_median_backoff, fit_mode_backoff, holdout_flag, select_mode_backoff
from sievework.operators.presets import VEHICLES
from sievework.operators.sketches import approx_quantiles, heavy_hitters, sampled_rates
from sievework.operators.validation import accepted_files, lines_of
from sievework.plans.gold_reports import make_spelling_variants_frame
from sievework.plans.silver import quality_latest, typed_latest
from sievework.session import fresh_root
from sievework.sources.landing import Landing, resolve_latest

log = logging.getLogger(__name__)

MIN_PREFIX = 5


def spelling_links(keys: DataFrame) -> DataFrame:
    """Edges between keys at edit distance 1, or where one is a long-enough prefix.

    No pairs are enumerated within a group. Keys that differ by one
    substitution at position i share the string with position i deleted, and
    all keys sharing it form a clique, so each is linked to the group's
    smallest key. A key equal to another key with one character deleted is
    linked to it by an equality join, and so is a key equal to a prefix (of at
    least five characters) of another key.
    """
    k = keys.select("key", F.length("key").alias("n"))
    positions = F.sequence(F.lit(1), F.col("n"))
    def delete_at(i: F.Column) -> F.Column:
        head = F.substring(F.col("key"), F.lit(1), i - 1)
        tail = F.substring(F.col("key"), i + 1, F.col("n"))
        return F.struct(i.alias("pos"), F.concat(head, tail).alias("sig"))

    deletions = k.select("key", F.inline(F.transform(positions, delete_at)))
    group_min = deletions.groupBy("sig", "pos").agg(F.min("key").alias("dst"))
    substitutions = deletions.join(group_min, ["sig", "pos"]).select(F.col("key").alias("src"), "dst")
    one_shorter = deletions.join(keys.select(F.col("key").alias("sig")), "sig").select(
        F.col("key").alias("src"), F.col("sig").alias("dst")
    )
    prefixes = k.where(F.col("n") > MIN_PREFIX).select(
        "key",
        F.explode(
            F.transform(F.sequence(F.lit(MIN_PREFIX), F.col("n") - 1), lambda j: F.substring(F.col("key"), F.lit(1), j))
        ).alias("prefix"),
    )
    prefix_links = prefixes.join(keys.select(F.col("key").alias("prefix")), "prefix").select(
        F.col("key").alias("src"), F.col("prefix").alias("dst")
    )
    return substitutions.unionByName(one_shorter).unionByName(prefix_links)


def make_spelling_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near spellings of makes grouped into clusters named by their busiest key."""
    variants = make_spelling_variants_frame(Landing.load(spark, tables_dir)).select("key", "lines").checkpoint()
    labels = connected_components(spelling_links(variants), variants.select(F.col("key").alias("id")))
    keyed = variants.join(labels.withColumnRenamed("id", "key"), "key")
    best = Window.partitionBy("label").orderBy(F.col("lines").desc(), F.col("key").asc())
    heads = keyed.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(
        "label", F.col("key").alias("cluster")
    )
    return keyed.join(heads, "label").select("key", "cluster", F.col("lines").cast("bigint"))


def vehicle_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of all accepted vehicle exports linked into entities.

    Lines sharing a unique_id are one vertex. Lines sharing a vehicle token
    are linked through the token's smallest unique_id (a star, not all
    pairs), and the components of that graph are the entities.
    """
    landing = Landing.load(spark, tables_dir)
    files = accepted_files(landing, VEHICLES)
    lines = lines_of(landing, "vehicles", [f.file_id for f in files])
    typed = apply_contract(lines, VEHICLES, keep=("file_id", "line_no"), map_tokens=True).select("file_id", "line_no", "unique_id")
    tokens = lines.select("file_id", "line_no", clean_text("VEHICLE_ID").alias("token"))
    rows = typed.join(tokens, ["file_id", "line_no"]).where(F.col("unique_id").isNotNull()).checkpoint()
    pairs = rows.where(F.col("token").isNotNull() & (F.col("token") != "")).select("token", "unique_id").distinct()
    star = pairs.groupBy("token").agg(F.min("unique_id").alias("dst"))
    edges = skew_safe_left_lookup(pairs, star, "token").select(F.col("unique_id").alias("src"), "dst")
    labels = connected_components(edges, rows.select(F.col("unique_id").alias("id")).distinct())
    return rows.join(labels.withColumnRenamed("id", "unique_id"), "unique_id").select(
        "file_id", "line_no", F.col("label").alias("entity_id")
    )


def approx_top_makes(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Makes holding at least 1% of the newest export's lines, with their counts."""
    landing = Landing.load(spark, tables_dir)
    raw = landing.file_frame(resolve_latest(landing, "vehicles", "full").file_id)
    makes = raw.select(F.upper(trim_whitespace("VEHICLE_MAKE")).alias("make"))
    return heavy_hitters(makes, "make", share)


def approx_vehicle_year_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of model year in the newest export."""
    typed = typed_latest(Landing.load(spark, tables_dir))
    return approx_quantiles(typed, "vehicle_year")


def sampled_quality_estimate(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """Quarantine and discard rates from a seeded Bernoulli sample, with 95% intervals."""
    tagged = quality_latest(Landing.load(spark, tables_dir), keep_position=True).tagged
    return sampled_rates(spark, tagged, fraction)


YEAR_LOW, YEAR_HIGH = 1900, 2027


def _feature_lines(landing: Landing) -> DataFrame:
    info = resolve_latest(landing, "vehicles", "full")
    raw = landing.file_frame(info.file_id, keep_position=True)
    typed = apply_contract(raw, VEHICLES, keep=("file_id", "line_no"))
    feats = raw.select(
        "file_id",
        "line_no",
        spelling_key(clean_text("VEHICLE_MAKE")).alias("make_key"),
        F.upper(clean_text("VEHICLE_MODEL")).alias("model_key"),
        spelling_key(clean_text("VEHICLE_TYPE")).alias("type_key"),
    )
    return typed.join(feats, ["file_id", "line_no"])


def impute_vehicle_years(landing: Landing, seed: int = 2026) -> tuple[DataFrame, dict]:
    """Suggested years for lines with a missing or out-of-range year.

    Trains a median back-off (model, then make and type, then make) on 90%
    of the valid lines and reports mean absolute error on the held-out 10%
    against always predicting the training median.
    """
    lines = _feature_lines(landing).checkpoint()
    y = F.col("vehicle_year")
    valid = y.isNotNull() & y.between(YEAR_LOW, YEAR_HIGH)
    labelled = lines.where(valid).withColumn("_held", holdout_flag(seed))
    train = labelled.where(~F.col("_held"))
    levels = [("model_key",), ("make_key", "type_key"), ("make_key",)]
    model = fit_median_backoff(train, levels, "vehicle_year")

    def clamp(c: F.Column) -> F.Column:
        return F.least(F.greatest(F.round(c).cast("bigint"), F.lit(YEAR_LOW)), F.lit(YEAR_HIGH))

    held = model.predict(labelled.where(F.col("_held")), "predicted_year")
    err = held.agg(
        F.avg(F.abs(clamp(F.col("predicted_year")) - y)).alias("model_mae"),
        F.avg(F.abs(F.lit(model.fallback) - y)).alias("baseline_mae"),
        F.count(F.lit(1)).alias("held_out"),
    ).collect()[0].asDict()
    log.info("vehicle year imputation held-out error: %s", err)
    targets = lines.where(~valid | y.isNull())
    out = model.predict(targets, "predicted_year").select("file_id", "line_no", clamp(F.col("predicted_year")).alias("predicted_year"))
    return out, err


def write_held_out(spark: SparkSession, name: str, figures: dict) -> str:
    """Write a model's held-out figures as JSON lines ``measure, value`` under the shared folder; returns the path."""
    path = f"{fresh_root(spark, name)}/held_out"
    rows = [(k, None if v is None else str(v)) for k, v in figures.items()]
    spark.createDataFrame(rows, "measure string, value string").coalesce(1).write.json(path)
    log.info("%s: held-out figures written to %s", name, path)
    return path


def vehicle_year_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested model years for lines quarantined for a bad year; the held-out errors are written beside."""
    out, errors = impute_vehicle_years(Landing.load(spark, tables_dir))
    write_held_out(spark, "vehicle_year_imputation", errors)
    return out


UNKNOWN_TYPES = ("UNKNOWN", "UNK", "TK", "OTHER")


def predict_vehicle_types(landing: Landing, seed: int = 2026) -> tuple[DataFrame, dict]:
    """Canonical vehicle type predicted from make and model for unknown types.

    The canonical type is the type's letters and digits in upper case, so
    spellings that differ only in case, spacing or punctuation agree. Trains
    a most-frequent-type back-off on 90% of the lines with a known type,
    choosing between make-and-model, model and make groups and the overall
    mode on a validation slice of the training lines, and reports held-out
    accuracy against the overall mode.
    """
    lines = _feature_lines(landing).checkpoint()
    t = F.col("type_key")
    known = t.isNotNull() & (t != "") & ~t.isin(*UNKNOWN_TYPES)
    labelled = lines.where(known).withColumn("_held", holdout_flag(seed)).withColumn("_val", holdout_flag(seed + 1))
    train = labelled.where(~F.col("_held") & ~F.col("_val"))
    chains = [[("make_key", "model_key"), ("model_key",), ("make_key",)], [("model_key",), ("make_key",)], [("make_key",)], []]
    chosen = select_mode_backoff(train, labelled.where(~F.col("_held") & F.col("_val")), chains, "type_key")
    model = fit_mode_backoff(labelled.where(~F.col("_held")), [keys for keys, _ in chosen.levels], "type_key")
    held = model.predict(labelled.where(F.col("_held")), "predicted_type")
    acc = held.agg(
        F.avg((F.col("predicted_type") == t).cast("double")).alias("model_accuracy"),
        F.avg((F.lit(model.fallback) == t).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("held_out"),
    ).collect()[0].asDict()
    log.info("vehicle type prediction held-out accuracy: %s", acc)
    targets = lines.where(~known | t.isNull())
    out = model.predict(targets, "predicted_type").select(
        "file_id", "line_no", "vehicle_make", F.col("vehicle_type").alias("raw_type"), "predicted_type"
    )
    return out, acc


def vehicle_type_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted canonical types for lines whose type is missing or unknown; the held-out accuracy is written beside."""
    out, accuracy = predict_vehicle_types(Landing.load(spark, tables_dir))
    write_held_out(spark, "vehicle_type_prediction", accuracy)
    return out
