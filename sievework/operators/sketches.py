"""Approximate summaries and sampled estimates of large tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(df: DataFrame, column: str, probs: tuple[float, ...] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of a column, one row per probability.

    Every value is an input value; its rank error is at most ``1/accuracy``
    of the non-NULL count. An empty input gives NULL values.
    """
    arr = F.percentile_approx(F.col(column), F.array(*[F.lit(p) for p in probs]), accuracy)
    rows = [F.struct(F.lit(float(p)).alias("p"), F.get("q", F.lit(i)).cast("bigint").alias(column)) for i, p in enumerate(probs)]
    return df.agg(arr.alias("q")).select(F.inline(F.array(*rows)))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows (NULL and '' count in the total).

    Counts are combined map-side per value, so only one row per distinct value
    crosses the shuffle; the total is one global count, used as a literal
    threshold so no task ever gathers all values.
    """
    total = df.count()
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.where(
        F.col(column).isNotNull() & (F.col(column) != "") & (F.col("n") >= F.lit(share * total))
    ).select(column, F.col("n").cast("bigint").alias("est_lines"))


def wilson_interval(successes: int, trials: int, z: float = 1.959963984540054) -> tuple[float | None, float, float]:
    """Estimate and Wilson score interval of a binomial proportion."""
    if trials == 0:
        return None, 0.0, 1.0
    p = successes / trials
    denom = 1 + z * z / trials
    centre = (p + z * z / (2 * trials)) / denom
    half = z * math.sqrt(p * (1 - p) / trials + z * z / (4 * trials * trials)) / denom
    return p, min(p, max(0.0, centre - half)), max(p, min(1.0, centre + half))


def sampled_rates(
    spark: SparkSession, tagged: DataFrame, fraction: float = 0.01, seed: int = 20260227
) -> DataFrame:
    """Quarantine and discard rates estimated from a Bernoulli sample of rows.

    A hash of the seed and the row's ``file_id`` and ``line_no`` decides whether
    it enters the sample, so reruns repeat however the rows are partitioned.
    The counts come from one aggregate; an empty sample has NULL estimates.
    """
    steps = 1 << 30
    sample = tagged.where(F.pmod(F.xxhash64(F.lit(seed), "file_id", "line_no"), F.lit(steps)) < F.lit(fraction * steps))
    row = sample.agg(
        F.count(F.lit(1)).alias("m"),
        F.count_if(F.col("route") == "quarantine").alias("q"),
        F.count_if(F.col("route") == "discard").alias("d"),
    ).collect()[0]
    rows = [("quarantine_rate", *wilson_interval(row.q, row.m)), ("discard_rate", *wilson_interval(row.d, row.m))]
    return spark.createDataFrame(rows, "metric string, estimate double, ci_low double, ci_high double")
