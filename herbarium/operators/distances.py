"""Great-circle distances between the places of a set."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herbarium.session import materialize

EARTH_RADIUS_KM = 6371.0
SMALL_CELL = 16  # places of two cells that are compared one by one
SPLIT = 4


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance on a sphere between two structs of latitude and longitude in degrees, accurate near and far."""
    north_a, north_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    east = F.radians(b["longitude"] - a["longitude"])
    across = F.cos(north_b) * F.sin(east)
    along = F.cos(north_a) * F.sin(north_b) - F.sin(north_a) * F.cos(north_b) * F.cos(east)
    inward = F.sin(north_a) * F.sin(north_b) + F.cos(north_a) * F.cos(north_b) * F.cos(east)
    return F.atan2(F.sqrt(across * across + along * along), inward) * EARTH_RADIUS_KM


def _cell(place: Column, parts: int) -> Column:
    """The cell of a place when 360 degrees are cut into ``parts``."""
    north, east = ((place[c] + shift) / 360 * parts for c, shift in (("latitude", 90), ("longitude", 180)))
    return F.struct(*[F.least(F.floor(x), F.lit(parts - 1).cast("long")).alias(name) for x, name in ((north, "north"), (east, "east"))])


def greatest_distance(places: DataFrame) -> DataFrame:
    """The greatest distance between any two places of each ``set``, as ``km``; 0 for a single place.

    ``places`` has the columns set (a struct, whose fields may be NULL), latitude and longitude
    (doubles in degrees).  Places are gathered into cells, and one place stands for its cell.
    Two cells go on only if their places could lie further apart than the furthest pair known;
    those with few places are compared place by place, the others are cut into smaller cells.
    A large set thus compares the cells along its rim, not all its pairs.
    """
    spots = materialize(places.select("set", F.struct("latitude", "longitude").alias("place")).distinct())
    found, waiting, parts = [], None, 1
    while True:
        left = spots if waiting is None else spots.join(waiting.select("set").distinct(), "set", "left_semi")
        cells = left.groupBy("set", _cell(F.col("place"), parts).alias("cell")).agg(F.count("*").alias("n"), F.min("place").alias("place"))
        if waiting is None:
            pairs = cells.select("set", F.col("cell").alias("a"), F.col("cell").alias("b"), F.col("n").alias("n_a"), F.col("n").alias("n_b"), F.lit(0.0).alias("km"), F.lit(0.0).alias("known"))
        else:
            sides = [
                cells.select("set", _cell(F.col("place"), parts // SPLIT).alias(f"in_{x}"), F.col("cell").alias(x), F.col("n").alias(f"n_{x}"), F.col("place").alias(f"place_{x}"))
                for x in ("a", "b")
            ]
            pairs = (
                waiting.join(sides[0], ["set", "in_a"])
                .join(sides[1], ["set", "in_b"])
                .where("in_a <> in_b OR a <= b")
                .select("set", "a", "b", "n_a", "n_b", great_circle_km(F.col("place_a"), F.col("place_b")).alias("km"), "known")
            )
        pairs = materialize(pairs)
        known = pairs.groupBy("set").agg(F.max(F.greatest("km", "known")).alias("known"))
        found.append(known.select("set", F.col("known").alias("km")))
        # No place is further from the one that stands for its cell than a cell's height and width.
        extent = 2 * math.radians(360 / parts) * EARTH_RADIUS_KM
        reach = F.col("km") + F.when(F.col("n_a") > 1, extent).otherwise(0.0) + F.when(F.col("n_b") > 1, extent).otherwise(0.0)
        further = pairs.drop("known").join(known, "set").where((F.greatest("n_a", "n_b") > 1) & (reach + 1e-6 >= F.col("known")))
        few = F.greatest("n_a", "n_b") <= SMALL_CELL
        one, other = (spots.select("set", _cell(F.col("place"), parts).alias(x), F.col("place").alias(f"place_{x}")) for x in ("a", "b"))
        compared = further.where(few).select("set", "a", "b").join(one, ["set", "a"]).join(other, ["set", "b"])
        found.append(compared.groupBy("set").agg(F.max(great_circle_km(F.col("place_a"), F.col("place_b"))).alias("km")))
        waiting = materialize(further.where(~few).select("set", F.col("a").alias("in_a"), F.col("b").alias("in_b"), "known"))
        if waiting.isEmpty():
            break
        parts *= SPLIT
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy("set").agg(F.max("km").alias("km"))
