"""Location ids that stand for the same spot.

Positions are put into cubes so small that all positions of a cube are close to
each other. What remains is to find out which neighbouring cubes hold two close
positions. The bounding boxes of their positions mostly tell; where they don't,
both cubes are halved and their parts compared, so that crowded spots are never
compared position by position.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkin_analytics.operators.components import connected_components
from checkin_analytics.runtime import cut_lineage

EARTH_M = 6_371_000  # radius of the sphere that distances are measured on
AXES = ("x", "y", "z")


def usable_positions(checkins: DataFrame) -> DataFrame:
    """(location_id, latitude, longitude): the position that most check-ins of a location have.

    Missing, impossible and zero coordinates don't count; ties go to the smaller latitude, then longitude.
    """
    usable = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"
    counts = checkins.where(usable).groupBy("location_id", "latitude", "longitude").agg((-F.count("*")).alias("less"))
    best = counts.groupBy("location_id").agg(F.min(F.struct("less", "latitude", "longitude")).alias("best"))
    return best.select("location_id", "best.latitude", "best.longitude")


def _cube(side: float, level: int) -> Column:
    return F.struct(*[F.floor(F.col(c) / side * 2**level).alias(c) for c in AXES])


def _boxes(points: DataFrame, side: float, level: int) -> DataFrame:
    """The bounding box of the positions in each cube of a level."""
    ends = [f(c).alias(f"{name}_{c}") for c in AXES for name, f in (("min", F.min), ("max", F.max))]
    return cut_lineage(points.groupBy(_cube(side, level).alias("cube")).agg(*ends, F.min("location_id").alias("place")))


def _square_gap(nearest: bool) -> Column:
    """Squared distance of the nearest, or the farthest, points of the boxes a and b."""
    gaps = []
    for c in AXES:
        one, other = (F.col(f"a.max_{c}") - F.col(f"b.min_{c}"), F.col(f"b.max_{c}") - F.col(f"a.min_{c}"))
        gap = F.greatest(-one, -other, F.lit(0.0)) if nearest else F.greatest(one, other)
        gaps.append(gap * gap)
    return gaps[0] + gaps[1] + gaps[2]


def _facing_cubes(boxes: DataFrame, side: float) -> DataFrame:
    """Pairs (a, b) of occupied cubes that are at most two cubes apart, each once."""
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(n).alias(c) for n, c in zip(s, AXES)]) for s in steps]))
    beside = boxes.select(F.col("cube").alias("a"), step.alias("step"))
    beside = beside.select("a", F.struct(*[(F.col(f"a.{c}") + F.col(f"step.{c}")).alias(c) for c in AXES]).alias("b"))
    middle = [(F.col(f"b.{c}") + 0.5) * side for c in AXES]
    height = F.sqrt(middle[0] * middle[0] + middle[1] * middle[1] + middle[2] * middle[2])
    on_surface = F.abs(height - EARTH_M) <= side  # other cubes hold no positions
    return beside.where(on_surface).join(boxes.select(F.col("cube").alias("b")), "b", "left_semi").select("a", "b")


def _close_cubes(points: DataFrame, boxes: DataFrame, side: float, metres: float) -> DataFrame:
    """(src, dst): places of cubes that hold two positions at most ``metres`` apart."""
    limit = (2 * EARTH_M * math.sin(metres / 2 / EARTH_M)) ** 2  # of the straight line through the ground
    named = boxes.select("cube", "place")
    pairs = _facing_cubes(boxes, side)
    pairs = pairs.join(named.toDF("a", "src"), "a").join(named.toDF("b", "dst"), "b")
    level, links = 0, None
    while True:
        sides = pairs.join(boxes.select(F.col("cube").alias("a"), F.struct(*boxes.columns).alias("box_a")), "a")
        sides = sides.join(boxes.select(F.col("cube").alias("b"), F.struct(*boxes.columns).alias("box_b")), "b")
        sides = sides.select("src", "dst", F.col("a").alias("cube_a"), F.col("b").alias("cube_b"), F.col("box_a").alias("a"), F.col("box_b").alias("b"))
        judged = sides.select("src", "dst", "cube_a", "cube_b", (_square_gap(nearest=False) <= limit).alias("close"), _square_gap(nearest=True).alias("gap"))
        judged = cut_lineage(judged.where(F.col("gap") <= limit).drop("gap"))
        found = judged.where("close").select("src", "dst").distinct()
        links = found if links is None else links.unionByName(found)
        unclear = judged.where("NOT close").join(found, ["src", "dst"], "left_anti")
        if unclear.isEmpty():
            return links
        parts = cut_lineage(points.select(_cube(side, level).alias("whole"), _cube(side, level + 1).alias("part")).distinct())
        level += 1
        boxes = _boxes(points, side, level)
        pairs = unclear.join(parts.toDF("cube_a", "a"), "cube_a").join(parts.toDF("cube_b", "b"), "cube_b").select("a", "b", "src", "dst")


def duplicate_places(checkins: DataFrame, metres: float = 25.0) -> DataFrame:
    """(location_id, place_id, locations): location ids whose positions are chained by steps of at most ``metres``.

    ``place_id`` is the smallest id of the place and ``locations`` how many ids it
    has. Locations that are alone, or have no usable position, are left out.
    """
    side = metres / 1.74  # a little under the root of 3, so a cube's diagonal is shorter than ``metres``
    up, around = F.radians("latitude"), F.radians("longitude")
    places = [F.cos(up) * F.cos(around), F.cos(up) * F.sin(around), F.sin(up)]
    points = cut_lineage(usable_positions(checkins).select("location_id", *[(p * EARTH_M).alias(c) for p, c in zip(places, AXES)]))
    boxes = _boxes(points, side, 0)
    chained = connected_components(_close_cubes(points, boxes, side, metres))
    named = points.select("location_id", _cube(side, 0).alias("cube")).join(boxes.select("cube", "place"), "cube")
    named = cut_lineage(
        named.join(chained.toDF("place", "component"), "place", "left").select("location_id", F.coalesce("component", "place").alias("place_id"))
    )
    sizes = cut_lineage(named.groupBy("place_id").agg(F.count("*").alias("locations")).where("locations > 1"))
    return named.join(sizes, "place_id").select("location_id", "place_id", "locations")


# Reference SQL (DuckDB dialect).
DUPLICATE_PLACES_SQL = """
WITH RECURSIVE
spots AS (
  SELECT location_id, latitude AS y, longitude AS x FROM (
    SELECT location_id, latitude, longitude,
           row_number() OVER (PARTITION BY location_id ORDER BY count(*) DESC, latitude, longitude) AS r
    FROM checkins
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY 1, 2, 3)
  WHERE r = 1),
close AS MATERIALIZED (
  SELECT a.location_id AS here, b.location_id AS there FROM spots a JOIN spots b
  ON b.y BETWEEN a.y - 0.001 AND a.y + 0.001 AND a.location_id <> b.location_id
  WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.y - b.y) / 2) ** 2
        + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(a.x - b.x) / 2) ** 2))) <= 25),
spread(location_id, root) AS (
  SELECT DISTINCT here, here FROM close
  UNION SELECT c.there, s.root FROM spread s JOIN close c ON c.here = s.location_id WHERE s.root < c.there),
named AS (SELECT location_id, min(root) AS place_id FROM spread GROUP BY 1)
SELECT location_id, place_id, count(*) OVER (PARTITION BY place_id) AS locations FROM named
"""
