"""Connected components over an edge list, as alternating star contractions.

Every round turns each vertex's edges towards its smallest neighbour, first
those that lead to larger vertices and then those that lead to smaller ones
(the large-star and small-star steps of Kiveris et al., 2014). Both keep the
components as they are, and the edges end as one star around the smallest
vertex of each component. The number of rounds grows with the logarithm of a
component's size, so no bound on it is needed.

Each round's edges are checkpointed to the session's shared checkpoint folder,
which cuts the lineage and survives lost executors. Minima combine before the
shuffle, and the lookups are joins that adaptive execution can split when one
vertex has a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.session import checkpoint_base


def _turned(edges: DataFrame) -> DataFrame:
    """One round: edges ``(low, high)`` of the same components, closer to stars."""
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
    nearest = both.groupBy("low").agg(F.min("high").alias("best"))
    large = edges.join(nearest, "low").select(F.least("low", "best").alias("low"), "high").distinct()
    smallest = large.groupBy("high").agg(F.min("low").alias("best"))
    small = large.join(smallest, "high")
    moved = small.where("low != best").select(F.col("best").alias("low"), F.col("low").alias("high"))
    return moved.unionByName(smallest.select(F.col("best").alias("low"), "high")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Component label (smallest vertex id) for every vertex.

    ``edges`` has columns ``src`` and ``dst``; ``vertices`` (optional) has a
    column ``id`` and adds isolated vertices. Returns columns ``id, label``.
    Edges with a null end are ignored; a loop only names its vertex.
    """
    checkpoint_base(edges.sparkSession)
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    stars = (
        known.select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).distinct().checkpoint()
    )
    loops = stars.where("low = high").select(F.col("low").alias("id"))
    stars = stars.where("low != high")
    before = _fingerprint(stars)
    while before[0]:
        stars = _turned(stars).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    labels = stars.select(F.col("high").alias("id"), F.col("low").alias("label"))
    roots = stars.select(F.col("low").alias("id")).unionByName(loops)
    if vertices is not None:
        roots = roots.unionByName(vertices.select("id").where(F.col("id").isNotNull()))
    alone = roots.distinct().join(labels, "id", "left_anti")
    return labels.unionByName(alone.select("id", F.col("id").alias("label")))
