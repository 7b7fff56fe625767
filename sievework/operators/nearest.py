"""Nearest-neighbour lookup on the globe, as equal joins over grids with growing cells.

Positions are points on a unit sphere cut into cubes, so neither the poles nor the date line need care. A point's
own cube and the 26 around it hold every place within one edge. Each round joins the points that still lack a certain
answer to the places in those cubes; a nearest place within one edge is final, and the others go on with longer
edges. Dense areas are thus settled over short distances, and only remote points ever look far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievework.session import checkpoint_base

EARTH_RADIUS = 6371008.8
#: Edge of the first cubes in metres, and how much longer each round's are.
FIRST_EDGE, GROWTH = 8.0, 4.0
#: Places in one cube of this edge count as one, which bounds how many a first lookup can meet.
MERGED_WITHIN = 0.5
AXES = ("x", "y", "z")


def _with_position(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(axis: str, edge: float) -> Column:
    return F.floor(F.col(axis) * (EARTH_RADIUS / edge))


def nearest_places(points: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """For each distinct ``latitude, longitude`` of ``points``: ``name`` of the nearest place, and ``distance_m``.

    Distances are great-circle ones on a sphere of EARTH_RADIUS. The place returned lies at most a metre farther away
    than the nearest. Without places there are no rows; points without a position get none.
    """
    checkpoint_base(points.sparkSession)
    known = _with_position(places.where("latitude is not null and longitude is not null").select("latitude", "longitude", name))
    merged = known.groupBy(*[_cube(a, MERGED_WITHIN).alias(f"c{a}") for a in AXES]).agg(F.min(F.struct(*AXES, name)).alias("place"))
    known = merged.select(*[F.col(f"place.{a}").alias(f"p{a}") for a in AXES], f"place.{name}").checkpoint()
    waiting = _with_position(points.where("latitude is not null and longitude is not null").select("latitude", "longitude").distinct()).checkpoint()
    settled = waiting.select("latitude", "longitude", F.lit(None).cast(places.schema[name].dataType).alias(name), F.lit(0.0).alias("distance_m")).limit(0)
    if known.isEmpty():
        return settled
    edge, around = FIRST_EDGE, F.array(*[F.lit(k) for k in (-1, 0, 1)])
    while not waiting.isEmpty():
        asked = waiting
        for a in AXES:
            asked = asked.withColumn(f"d{a}", F.explode(around)).withColumn(f"c{a}", _cube(a, edge) + F.col(f"d{a}")).drop(f"d{a}")
        cubes = known.withColumns({f"c{a}": _cube(f"p{a}", edge) for a in AXES})
        apart = F.sqrt(sum(F.pow(F.col(a) - F.col(f"p{a}"), F.lit(2.0)) for a in AXES))
        met = asked.join(cubes, [f"c{a}" for a in AXES]).groupBy("latitude", "longitude").agg(F.min(F.struct(apart.alias("apart"), name)).alias("best"))
        certain = met.where(F.col("best.apart") * EARTH_RADIUS <= edge)
        found = certain.select(
            "latitude", "longitude", f"best.{name}", (2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.col("best.apart") / 2))).alias("distance_m")
        ).checkpoint()
        settled = settled.unionByName(found)
        waiting = waiting.join(found, ["latitude", "longitude"], "left_anti").checkpoint()
        edge *= GROWTH
    return settled
