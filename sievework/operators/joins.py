"""Keyed lookups, latest versions and record diffs that stay safe under skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SAMPLE = 0.01
HOT_KEY_SHARE = 0.01


def latest_version(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL key: the row greatest by ``order`` (then by content).

    Uses one hash aggregate of ``max(struct(order..., row))``, so a hot key
    is combined map-side instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(packed).select(key, "_v.*").select(*df.columns)


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, fraction: float = HOT_KEY_SAMPLE, seed: int = 7) -> list:
    """Keys that hold about ``share`` or more of the rows, found from a sample.

    The sample only picks which keys get the broadcast path; every row is
    still joined. At most ``1/share`` keys can qualify, so the list is small.
    One job: a rollup gives the sampled count of every key plus the
    sample's total, and a distributed top-k keeps only the largest counts.
    """
    limit = int(1 / share) + 1
    rows = (
        df.select(key)
        .sample(fraction=fraction, seed=seed)
        .rollup(key)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
        .orderBy(F.col("g").desc(), F.col("n").desc())
        .limit(limit + 2)
        .collect()
    )
    if not rows or rows[0].g != 1:
        return []
    total = rows[0].n
    return [r[0] for r in rows[1:] if r[0] is not None and r.n >= share * total][:limit]


def skew_safe_left_lookup(big: DataFrame, lookup: DataFrame, key: str, hot: list | None = None) -> DataFrame:
    """Left join of a large table to a lookup that is unique per key.

    Rows of hot keys are joined to the lookup rows of those keys by
    broadcast (at most one lookup row per hot key, so the broadcast side is
    bounded by the hot-key list); all other rows take the ordinary shuffle
    join. A key holding a third of all rows is thus never sent to one task.
    """
    if hot is None:
        hot = hot_keys(big, key)
    if not hot:
        return big.join(lookup, key, "left")
    k = F.col(key)
    is_hot = k.isin(*hot)
    hot_part = big.where(is_hot).join(F.broadcast(lookup.where(is_hot)), key, "left")
    cold_part = big.where(~is_hot | k.isNull()).join(lookup.where(~is_hot), key, "left")
    return hot_part.unionByName(cold_part)


def changed_columns(columns: list[str], old: str = "o", new: str = "n") -> Column:
    """Names of the listed columns whose old and new values differ (NULL = NULL)."""
    flags = [F.when(~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")), F.lit(c)) for c in columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def record_diff(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key present in either side: 'inserted', 'deleted' or 'updated', with columns.

    Both sides must be unique per key. Keys whose compared columns are all
    equal get no row.
    """
    joined = old.alias("o").join(new.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_old, in_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    diff = changed_columns(columns)
    change = F.when(~in_old, F.lit("inserted")).when(~in_new, F.lit("deleted")).when(F.size(diff) > 0, F.lit("updated"))
    out = joined.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        change.alias("change"),
        F.when(in_old & in_new, diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())
