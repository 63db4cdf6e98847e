"""Cores of communities: the largest group of a location's visitors in which everyone has many friends present.

The k-core of a graph is the largest set of nodes that each have k neighbours
within the set. All locations are searched at once. Every visitor starts with an
upper bound, the number of friends present, and each round lowers it to the
largest h such that h of these friends have a bound of h or more (Lü et al., "The
H-index of a network node", Nature Communications 2016). A location is done once
a round leaves the visitors with its highest bound k as they were: each then has
k neighbours among them, so they are the k-core, and no visitor can do better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkin_analytics.operators.social import colocated_pairs, distinct_visits, pair_directions
from checkin_analytics.runtime import cut_lineage


def _lowered(arcs: DataFrame, bounds: DataFrame) -> DataFrame:
    """The next bound of every node: (location_id, node, bound).

    Neighbours are counted by their bound before they meet, so a hub brings one
    row for each different bound around it.
    """
    around = arcs.join(bounds.withColumnRenamed("node", "other"), ["location_id", "other"])
    counts = around.groupBy("location_id", "node", "bound").agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("location_id", "node").orderBy(F.desc("bound"))
    at_least = counts.withColumn("n", F.sum("n").over(down))
    return at_least.groupBy("location_id", "node").agg(F.max(F.least("bound", "n")).alias("bound"))


def _highest(bounds: DataFrame) -> DataFrame:
    """(location_id, top): each location's highest bound and how many nodes have it."""
    sizes = bounds.groupBy("location_id", "bound").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("location_id").agg(F.max(F.struct("bound", "size")).alias("top"))


def top_cores(links: DataFrame) -> DataFrame:
    """(location_id, core_level, core_size) of every location that has links.

    ``links`` holds each linked pair (location_id, a, b) once. Rounds grow with the
    longest run of visitors who drop out one after the other; each round works
    only on the locations that are not done.
    """
    there = links.select("location_id", F.col("a").alias("node"), F.col("b").alias("other"))
    back = links.select("location_id", F.col("b").alias("node"), F.col("a").alias("other"))
    arcs = cut_lineage(there.unionByName(back))
    bounds = cut_lineage(arcs.groupBy("location_id", "node").agg(F.count(F.lit(1)).alias("bound")))
    before = cut_lineage(_highest(bounds))
    found, active = before.limit(0), arcs
    while True:
        bounds = cut_lineage(_lowered(active, bounds))
        now = cut_lineage(_highest(bounds))
        changed = cut_lineage(now.join(before, ["location_id", "top"], "left_anti"))
        found = found.unionByName(now.join(changed, "location_id", "left_anti"))
        if changed.isEmpty():
            return found.select("location_id", F.col("top.bound").alias("core_level"), F.col("top.size").alias("core_size"))
        open_ones = changed.select("location_id")
        active = arcs.join(open_ones, "location_id", "left_semi")
        bounds = bounds.join(open_ones, "location_id", "left_semi")
        before = changed


def community_cores(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """(location_id, core_level, core_size) for every visited location.

    ``core_level`` is the most friends that everyone in a group of its visitors can
    have within that group, and ``core_size`` counts the largest such group. Where
    no two visitors are friends, the level is 0 and all visitors are the core.
    """
    visits = cut_lineage(distinct_visits(checkins))
    cores = top_cores(colocated_pairs(visits, pair_directions(friendships)).select("location_id", "a", "b"))
    visitors = visits.groupBy("location_id").agg(F.count(F.lit(1)).alias("visitors"))
    return visitors.join(cores, "location_id", "left").select(
        "location_id",
        F.coalesce("core_level", F.lit(0)).cast("long").alias("core_level"),
        F.coalesce("core_size", "visitors").alias("core_size"),
    )
