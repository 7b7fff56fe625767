"""Subtree totals of any tree in join rounds, by parallel tree contraction.

Each round first rakes the leaves: a leaf's totals are final and go into its parent. Then it compresses chains: a
node with one child, itself no leaf, is taken out, and its child is tied to its parent with the node's own value on
the new link. Both neighbours of such a node stay in that round, as its random number is the smallest of the three,
so a chain of any length ends after a number of rounds that grows with its logarithm. Last the rounds are gone
through backwards, and every node taken out gets its child's total and what it had itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievework.llm.storage import stored


def _plus(a: str, b: str) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _rake(live: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves, and the other nodes with their leaves' totals added; ``child`` is the only child if it is no leaf."""
    children = live.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("children"), F.min("id").alias("child"))
    marked = stored(live.join(children, "id", "left"), "tree-marked")
    leaves, inner = marked.filter("children is null"), marked.filter("children is not null")
    sums = [F.sum(F.col(v) + F.col(f"link_{v}")).alias(f"raked_{v}") for v in values]
    raked = leaves.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("raked"), *sums)
    only = F.when((F.col("children") == 1) & F.col("raked").isNull(), F.col("child")).alias("child")
    fed = inner.join(raked, "id", "left").select("id", "parent", *[_plus(v, f"raked_{v}").alias(v) for v in values], *[f"link_{v}" for v in values], only)
    return leaves, stored(fed, "tree-inner")


def _compress(inner: DataFrame, values: list[str], seed: int) -> tuple[DataFrame, DataFrame]:
    """The nodes taken out of chains, each with the child that its total hangs on, and the nodes that stay."""
    node, parent, child = (F.xxhash64(name, F.lit(seed)) for name in ("id", "parent", "child"))
    leaves_chain = F.col("parent").isNotNull() & F.col("child").isNotNull() & (node < parent) & (node < child)
    chosen = inner.withColumn("out", F.coalesce(leaves_chain, F.lit(False)))
    gone = chosen.filter("out").select(
        F.col("child").alias("id"), F.col("id").alias("above"), F.col("parent").alias("new_parent"),
        *[F.col(v).alias(f"above_{v}") for v in values], *[F.col(f"link_{v}").alias(f"above_link_{v}") for v in values],
    )
    tied = stored(chosen.join(gone, "id", "left"), "tree-tied")
    taken = tied.filter("above is not null").select(F.col("id").alias("child"), F.col("above").alias("id"), *[_plus(f"above_{v}", f"link_{v}").alias(f"own_{v}") for v in values])
    links = [(_plus(f"above_{v}", f"above_link_{v}") + F.col(f"link_{v}")).alias(f"link_{v}") for v in values]
    return taken, tied.filter("not out").select("id", F.coalesce("new_parent", "parent").alias("parent"), *values, *links)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and each of ``values`` summed over the node's subtree, itself included.

    ``nodes`` has ``id``, ``parent`` (null for a root; there may be several) and the whole numbers ``values``, null
    counting as 0. Each id occurs once. A node whose parent is missing counts as a root, and a cycle raises an
    error. Other columns are ignored, and an empty table gives an empty result. Joins meet each id once on both
    sides, so a node with very many children is no hot key.
    """
    own = [F.coalesce(v, F.lit(0)).cast("long").alias(v) for v in values]
    live = stored(nodes.select("id", "parent", *own, *[F.lit(0).cast("long").alias(f"link_{v}") for v in values]), "tree")
    totals = live.select("id", *values).limit(0)
    rounds, left = [], live.count()
    while left:
        leaves, inner = _rake(live, values)
        taken, live = _compress(inner, values, len(rounds))
        rounds.append((leaves.select("id", *values), taken))
        before, left = left, live.count()
        if left == before:
            raise ValueError("some nodes lie on a cycle")
    for leaves, taken in reversed(rounds):
        if not taken.isEmpty():
            # A node's child left in a later round, so only what those hold is looked through.
            regained = taken.join(totals.withColumnRenamed("id", "child"), "child").select("id", *[_plus(v, f"own_{v}").alias(v) for v in values])
            totals = totals.unionByName(stored(regained, "tree-regained"))
        totals = totals.unionByName(leaves)
    return totals
