"""How much insured value stands within a distance of each location.

Points on the globe are sorted into cubes, in three dimensions, so that neither poles nor the 180th meridian are special. Two cubes whose
points are all within the distance add their totals to each other without looking at the points. Cubes that are all farther apart have
nothing to do with each other. What is left are pairs of cubes that the distance cuts through: they are divided into
smaller cubes until they hold so few points that those can be compared one by one. So dense places cost what stands along the circle's edge, not all their pairs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposure_engine.functions.terms import masked_coordinate
from exposure_engine.session import materialize
from exposure_engine.sources.schemas import COVERAGES

EARTH_RADIUS_KM = 6371.0
TOTAL = "decimal(38,2)"
AXES = ("x", "y", "z")
# Cubes are halved so many times at most, and compared point by point if they have at most so many pairs of points.
HALVINGS = 16
PAIRS_AT_ONCE = 10_000


def insured_points(working: DataFrame) -> DataFrame:
    """(LocationID, latitude, longitude, own_value) of the locations with usable coordinates; copies count once."""
    value = reduce(lambda a, b: a + b, (F.coalesce(F.col(f"Cov{c}Value"), F.lit(0)) for c in COVERAGES)).cast(TOTAL)
    place = [masked_coordinate("GeocodingLevel", c).alias(c.lower()) for c in ("Latitude", "Longitude")]
    rows = working.select("LocationID", *place, value.alias("own_value")).groupBy("LocationID").agg(F.first(F.struct("latitude", "longitude", "own_value")).alias("p")).select("LocationID", "p.*")
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    return rows.where(usable & ~F.isnan("latitude") & ~F.isnan("longitude"))


def cube(level: int) -> Column:
    return F.struct(*(F.shiftright(f"_{c}", HALVINGS - level).alias(c) for c in AXES))


def totals(prefix: str) -> list[Column]:
    return [F.sum("points").alias(f"{prefix}_points"), F.sum("value").alias(f"{prefix}_value"), F.count("*").alias(f"{prefix}_places")]


def accumulations(working: DataFrame, radius_km: float = 10.0, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """(LocationID, own_value, neighbours, accumulated_value) for each location with usable coordinates.

    Neighbours are the other locations within ``radius_km`` along the earth's surface, those at the same point included. Missing values count as 0.
    """
    if not 0 < radius_km < EARTH_RADIUS_KM:
        raise ValueError("radius_km must be positive and less than the earth's radius")
    reach = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    points = materialize(insured_points(working), "points")
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    position = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    places = points.groupBy("latitude", "longitude").agg(F.count("*").alias("points"), F.sum("own_value").alias("value"))
    places = places.withColumns({c: p * EARTH_RADIUS_KM for c, p in position.items()}).withColumns({f"_{c}": F.floor(F.col(c) / (reach / (1 << HALVINGS))) for c in AXES})
    places = materialize(places, "places")

    # At first, cubes as wide as the distance and those around them.
    around = F.array(*(F.struct(*(F.lit(d).alias(c) for c, d in zip(AXES, (i, j, k)))) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    first = places.groupBy(cube(0).alias("a")).agg(*totals("a"))
    moved = F.struct(*((F.col(f"a.{c}") + F.col(f"d.{c}")).alias(c) for c in AXES))
    pairs = first.withColumn("d", F.explode(around)).withColumn("b", moved).drop("d").join(places.groupBy(cube(0).alias("b")).agg(*totals("b")), "b")
    here = ["latitude", "longitude"]
    found: list[DataFrame] = []
    for level in range(HALVINGS + 1):
        pairs = materialize(pairs, "cubes")
        if pairs.isEmpty():
            break
        width = reach / (1 << level)
        steps = [F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in AXES]
        least = F.sqrt(sum((F.pow(F.greatest(s - 1, F.lit(0)) * width, F.lit(2)) for s in steps), F.lit(0.0)))
        most = F.sqrt(sum((F.pow((s + 1) * width, F.lit(2)) for s in steps), F.lit(0.0)))
        inside = pairs.where(most <= reach).groupBy("a").agg(F.sum("b_points").alias("near"), F.sum("b_value").alias("near_value"))
        found.append(places.withColumn("a", cube(level)).join(inside, "a").select(*here, "near", "near_value"))
        cut = pairs.where((most > reach) & (least <= reach))
        few = (F.col("a_places") * F.col("b_places") <= pairs_at_once) | F.lit(level == HALVINGS)
        mine = places.select(cube(level).alias("a"), *here, F.struct(*AXES).alias("p"))
        others = places.select(cube(level).alias("b"), F.struct(*AXES).alias("q"), "points", "value")
        apart = F.sqrt(sum((F.pow(F.col(f"p.{c}") - F.col(f"q.{c}"), F.lit(2)) for c in AXES), F.lit(0.0)))
        close = cut.where(few).select("a", "b").join(mine, "a").join(others, "b").where(apart <= reach)
        found.append(close.groupBy(*here).agg(F.sum("points").alias("near"), F.sum("value").alias("near_value")))
        if level < HALVINGS:
            halves = lambda side: places.groupBy(cube(level).alias(side), cube(level + 1).alias(f"{side}_half")).agg(*totals(side))
            pairs = cut.where(~few).select("a", "b").join(halves("a"), "a").join(halves("b"), "b").drop("a", "b").withColumnsRenamed({"a_half": "a", "b_half": "b"})
    every = reduce(DataFrame.unionByName, found).groupBy(*here).agg(F.sum("near").alias("near"), F.sum("near_value").alias("near_value")) if found else places.select(*here, F.col("points").alias("near"), F.col("value").alias("near_value"))
    # Each location has counted itself.
    return points.join(every, here).select("LocationID", "own_value", (F.col("near") - 1).cast("long").alias("neighbours"), F.col("near_value").cast(TOTAL).alias("accumulated_value"))
