"""Small learned fillers for missing values, trained and applied with Spark.

Both models are back-off tables: a statistic per most specific feature
group, falling back to a coarser group and finally to a global value. They
are fitted with grouped aggregates (medians as Greenwald-Khanna sketches,
modes as counted pairs), so training is one shuffle of group keys no matter
how many rows a group holds, and prediction is a chain of lookups.
Held-out rows are chosen by a hash of the row's position and a seed, which
repeats on every run and partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def holdout_flag(seed: int, share_pct: int = 10, keys: tuple[str, ...] = ("file_id", "line_no")) -> Column:
    """True for a seeded, repeatable ``share_pct`` percent of rows."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(100)) < share_pct


@dataclass
class BackoffModel:
    levels: list[tuple[tuple[str, ...], DataFrame]]
    fallback: object
    target: str

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        out = df
        picks = []
        for i, (keys, table) in enumerate(self.levels):
            col = f"_p{i}"
            out = out.join(table.withColumnRenamed(self.target, col), list(keys), "left")
            picks.append(F.col(col))
        out = out.withColumn(name, F.coalesce(*picks, F.lit(self.fallback)))
        return out.drop(*[f"_p{i}" for i in range(len(self.levels))])


def _all_present(keys: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def fit_median_backoff(train: DataFrame, levels: list[tuple[str, ...]], target: str, min_rows: int = 3) -> BackoffModel:
    """Median of ``target`` per feature group, for each back-off level.

    Groups with fewer than ``min_rows`` training rows are left to the next
    level.
    """
    tables = []
    for keys in levels:
        t = (
            train.where(_all_present(keys))
            .groupBy(*keys)
            .agg(F.percentile_approx(target, 0.5, 10000).alias(target), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_rows)
            .drop("_n")
        )
        tables.append((keys, t))
    overall = train.agg(F.percentile_approx(target, 0.5, 10000)).collect()[0][0]
    return BackoffModel(tables, overall, target)


def fit_mode_backoff(train: DataFrame, levels: list[tuple[str, ...]], target: str, min_rows: int = 20) -> BackoffModel:
    """Most frequent ``target`` per feature group (ties to the smallest value).

    Groups with fewer than ``min_rows`` training rows are left to the next
    level, so thin groups do not override the broader statistics.
    """
    tables = []
    for keys in levels:
        counts = train.where(_all_present(keys)).groupBy(*keys, target).agg(F.count(F.lit(1)).alias("_n"))
        order = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(target).asc())
        size = F.sum("_n").over(Window.partitionBy(*keys))
        t = (
            counts.withColumn("_r", F.row_number().over(order))
            .withColumn("_size", size)
            .where((F.col("_r") == 1) & (F.col("_size") >= min_rows))
            .drop("_r", "_n", "_size")
        )
        tables.append((keys, t))
    top = train.groupBy(target).count().orderBy(F.col("count").desc(), F.col(target).asc()).limit(1).collect()
    return BackoffModel(tables, top[0][0] if top else None, target)


def accuracy(model: BackoffModel, rows: DataFrame, truth: str) -> float:
    scored = model.predict(rows, "_pred")
    value = scored.agg(F.avg((F.col("_pred") == F.col(truth)).cast("double"))).collect()[0][0]
    return float(value) if value is not None else 0.0


def select_mode_backoff(train: DataFrame, validation: DataFrame, chains: list[list[tuple[str, ...]]], target: str) -> BackoffModel:
    """The back-off chain (the empty chain is the overall mode) best on validation rows."""
    best, best_acc = None, -1.0
    for chain in chains:
        model = fit_mode_backoff(train, chain, target)
        acc = accuracy(model, validation, target)
        if acc > best_acc:
            best, best_acc = model, acc
    return best
