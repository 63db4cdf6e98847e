"""Visits, friend lists and the friendship edges inside each location's visitors.

The key intermediate is the set of *co-located friend pairs*: (location, a, b)
where a and b are friends and both checked in at the location. It is found
without ever pairing visitors of a location with each other (quadratic in a
popular location's size) and without shipping the friendship graph anywhere:

1. each undirected pair is kept once, with flags for the directions listed;
2. the pair is expanded over the locations of its endpoint with fewer
   locations (a join), so a hub user with many friends and many places costs
   at most the places of each friend;
3. a left-semi join keeps the locations the other endpoint also visited.

Adaptive execution splits skewed join partitions when one location or user is
hot; every join is an equi-join on ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.functions import has_key
from checkin_analytics.operators.rankings import ranked
from checkin_analytics.runtime import cut_lineage


def distinct_visits(checkins: DataFrame) -> DataFrame:
    """(location_id, user_id) once per pair, whatever the times or repeats; a null id fails the query."""
    return checkins.where(has_key("location_id") & has_key("user_id")).select("location_id", "user_id").distinct()


def location_visitors(checkins: DataFrame) -> DataFrame:
    """Sorted distinct visitors per location, as an array (for presentation)."""
    return distinct_visits(checkins).groupBy("location_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("visitors")
    )


def friend_lists(friendships: DataFrame) -> DataFrame:
    """Sorted distinct listed friends per user of the first column, direction kept."""
    pairs = friendships.select("user_id", "friend_id").distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("friend_id")).alias("friends"))


def listed_pairs(friendships: DataFrame) -> DataFrame:
    """Distinct listed (user_id, friend_id) rows, direction and self-loops kept."""
    return friendships.select("user_id", "friend_id").distinct()


def pair_directions(friendships: DataFrame) -> DataFrame:
    """Each undirected pair a < b once, with ``fwd`` (a lists b) and ``bwd`` (b lists a).

    Self-loops are dropped; repeated rows collapse in a partial aggregate.
    """
    rows = friendships.where(F.col("user_id") != F.col("friend_id")).select(
        F.least("user_id", "friend_id").alias("a"),
        F.greatest("user_id", "friend_id").alias("b"),
        (F.col("user_id") < F.col("friend_id")).alias("fwd"),
        (F.col("user_id") > F.col("friend_id")).alias("bwd"),
    )
    return rows.groupBy("a", "b").agg(F.max("fwd").alias("fwd"), F.max("bwd").alias("bwd"))


def undirected_friendships(friendships: DataFrame) -> DataFrame:
    """Every friend pair in both directions, once, without self-loops."""
    pairs = pair_directions(friendships)
    return pairs.select(F.col("a").alias("user_id"), F.col("b").alias("friend_id")).unionByName(
        pairs.select(F.col("b").alias("user_id"), F.col("a").alias("friend_id"))
    )


def unreciprocated_friendships(friendships: DataFrame) -> DataFrame:
    """Listed pairs of two different users whose reverse is not listed."""
    pairs = pair_directions(friendships).where(F.col("fwd") != F.col("bwd"))
    return pairs.select(
        F.when(F.col("fwd"), F.col("a")).otherwise(F.col("b")).alias("user_id"),
        F.when(F.col("fwd"), F.col("b")).otherwise(F.col("a")).alias("friend_id"),
    )


def friend_counts(friendships: DataFrame) -> DataFrame:
    """Users ranked by distinct friends in the undirected network, most first."""
    und = undirected_friendships(friendships)
    counts = und.groupBy("user_id").agg(F.count(F.lit(1)).alias("friend_count"))
    return ranked(counts, "friend_count", "user_id")


def visitor_friends(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """Each distinct visit paired with each distinct listed friend of its user.

    Either table is shuffled once, as one set for each user, and the pairs are made after the last shuffle.
    """
    visited = checkins.where(has_key("location_id") & has_key("user_id")).groupBy("user_id").agg(F.collect_set("location_id").alias("places"))
    # In a struct, as a set leaves out nulls.
    listed = friendships.groupBy("user_id").agg(F.collect_set(F.struct("friend_id")).alias("friends"))
    places = visited.join(listed, "user_id").select("user_id", F.explode("places").alias("location_id"), "friends")
    return places.select("location_id", "user_id", F.explode("friends.friend_id").alias("friend_id"))


def colocated_pairs(visits: DataFrame, pairs: DataFrame, groups: Sequence[str] = ("location_id",)) -> DataFrame:
    """(groups..., a, b, fwd, bwd): friend pairs a < b who both visited the location.

    ``visits`` are distinct (groups..., user_id); ``pairs`` come from
    :func:`pair_directions` (or any frame with columns a, b and maybe others, which are kept).
    """
    kept = [c for c in pairs.columns if c not in ("a", "b")]
    # Written out, so that the joins on a hub user can be split.
    places = cut_lineage(visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("places")))
    fewer = F.col("pa") <= F.col("pb")
    oriented = (
        pairs.join(places.toDF("a", "pa"), "a")
        .join(places.toDF("b", "pb"), "b")
        .select(F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("via"), F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("other"), *kept)
    )
    # Rows multiply here, so they carry no more than the two users; which is a and which b follows from their order.
    expanded = oriented.join(visits.withColumnRenamed("user_id", "via"), "via")
    other_visits = visits.select(*groups, F.col("user_id").alias("other"))
    return expanded.join(other_visits, [*groups, "other"], "left_semi").select(
        *groups, F.least("via", "other").alias("a"), F.greatest("via", "other").alias("b"), *kept
    )


def colocated_self_loops(visits: DataFrame, friendships: DataFrame) -> DataFrame:
    """(location_id, user_id): visits of users who list themselves as a friend."""
    loops = friendships.where(F.col("user_id") == F.col("friend_id")).select("user_id").distinct()
    return visits.join(loops, "user_id", "left_semi").select("location_id", "user_id")


def colocated_friends(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """Listed friendship rows (direction kept) whose two users visited the same location."""
    return _colocated_friends(cut_lineage(distinct_visits(checkins)), friendships)


def _colocated_friends(visits: DataFrame, friendships: DataFrame) -> DataFrame:
    both = colocated_pairs(visits, pair_directions(friendships))
    forward = both.where("fwd").select(
        "location_id", F.col("a").alias("user_id"), F.col("b").alias("friend_id")
    )
    backward = both.where("bwd").select(
        "location_id", F.col("b").alias("user_id"), F.col("a").alias("friend_id")
    )
    loops = colocated_self_loops(visits, friendships).select(
        "location_id", "user_id", F.col("user_id").alias("friend_id")
    )
    return forward.unionByName(backward).unionByName(loops)


def friend_overlap(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """For every visit, how many listed friends of its user also visited there (0 included)."""
    visits = cut_lineage(distinct_visits(checkins))
    arcs = _colocated_friends(visits, friendships)
    per_visit = arcs.groupBy("location_id", "user_id").agg(
        F.count(F.lit(1)).alias("friends_at_location")
    )
    return (
        visits.join(per_visit, ["location_id", "user_id"], "left")
        .select(
            "location_id",
            "user_id",
            F.coalesce("friends_at_location", F.lit(0)).cast("long").alias("friends_at_location"),
        )
    )


def shared_locations_per_friend_pair(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """Undirected friend pairs (user_id < friend_id) with their number of common locations."""
    both = colocated_pairs(distinct_visits(checkins), pair_directions(friendships))
    return both.groupBy(F.col("a").alias("user_id"), F.col("b").alias("friend_id")).agg(
        F.count(F.lit(1)).alias("shared_locations")
    )


def user_profile(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per checking-in user: check-ins, distinct locations, friends and friends met.

    ``friends_met`` counts undirected friends with a check-in at some location
    the user also checked in at.
    """
    visits = distinct_visits(checkins)
    pairs = pair_directions(friendships)
    activity = checkins.groupBy("user_id").agg(F.count(F.lit(1)).alias("checkins"))
    places = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("locations"))
    ends = pairs.select(F.col("a").alias("user_id")).unionByName(pairs.select(F.col("b").alias("user_id")))
    friends = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends"))
    met_pairs = colocated_pairs(visits, pairs).select("a", "b").distinct()
    met_ends = met_pairs.select(F.col("a").alias("user_id")).unionByName(
        met_pairs.select(F.col("b").alias("user_id"))
    )
    met = met_ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("friends_met"))
    return (
        activity.join(places, "user_id")
        .join(friends, "user_id", "left")
        .join(met, "user_id", "left")
        .select(
            "user_id",
            "checkins",
            "locations",
            F.coalesce("friends", F.lit(0)).cast("long").alias("friends"),
            F.coalesce("friends_met", F.lit(0)).cast("long").alias("friends_met"),
        )
    )


# Reference SQL (DuckDB dialect) over tables registered under their names.
_PAIRS_SQL = """
WITH listed AS (SELECT DISTINCT user_id, friend_id FROM friendships),
visits AS (SELECT DISTINCT location_id, user_id FROM checkins)
"""

DISTINCT_VISITS_SQL = "SELECT DISTINCT location_id, user_id FROM checkins"

LOCATION_VISITORS_SQL = """
SELECT location_id, list(DISTINCT user_id ORDER BY user_id) AS visitors FROM checkins GROUP BY 1
"""

FRIEND_LISTS_SQL = """
SELECT user_id, list(DISTINCT friend_id ORDER BY friend_id) AS friends FROM friendships GROUP BY 1
"""

UNDIRECTED_FRIENDSHIPS_SQL = """
SELECT user_id, friend_id FROM friendships WHERE user_id <> friend_id
UNION
SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id
"""

UNRECIPROCATED_FRIENDSHIPS_SQL = """
SELECT DISTINCT f.user_id, f.friend_id FROM friendships f
WHERE f.user_id <> f.friend_id AND NOT EXISTS (
  SELECT 1 FROM friendships r WHERE r.user_id = f.friend_id AND r.friend_id = f.user_id)
"""

FRIEND_COUNTS_SQL = f"""
SELECT user_id, count(*) AS friend_count FROM ({UNDIRECTED_FRIENDSHIPS_SQL}) GROUP BY 1 ORDER BY 2 DESC, 1
"""

VISITOR_FRIENDS_SQL = _PAIRS_SQL + """
SELECT v.location_id, v.user_id, l.friend_id FROM visits v JOIN listed l USING (user_id)
"""

COLOCATED_FRIENDS_SQL = _PAIRS_SQL + """
SELECT a.location_id, l.user_id, l.friend_id
FROM visits a JOIN listed l ON l.user_id = a.user_id
JOIN visits b ON b.location_id = a.location_id AND b.user_id = l.friend_id
"""

FRIEND_OVERLAP_SQL = _PAIRS_SQL + """
, colocated AS (
  SELECT a.location_id, l.user_id, l.friend_id
  FROM visits a JOIN listed l ON l.user_id = a.user_id
  JOIN visits b ON b.location_id = a.location_id AND b.user_id = l.friend_id)
SELECT location_id, user_id, count(friend_id) AS friends_at_location
FROM visits LEFT JOIN colocated USING (location_id, user_id) GROUP BY 1, 2
"""

SHARED_LOCATIONS_PER_FRIEND_PAIR_SQL = """
WITH pairs AS (
  SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b
  FROM friendships WHERE user_id <> friend_id),
visits AS (SELECT DISTINCT location_id, user_id FROM checkins)
SELECT p.a AS user_id, p.b AS friend_id, count(*) AS shared_locations
FROM pairs p JOIN visits va ON va.user_id = p.a
JOIN visits vb ON vb.user_id = p.b AND vb.location_id = va.location_id
GROUP BY 1, 2
"""

USER_PROFILE_SQL = f"""
WITH und AS ({UNDIRECTED_FRIENDSHIPS_SQL}),
visits AS (SELECT DISTINCT location_id, user_id FROM checkins),
met AS (
  SELECT DISTINCT u.user_id, u.friend_id FROM und u
  JOIN visits va ON va.user_id = u.user_id
  JOIN visits vb ON vb.user_id = u.friend_id AND vb.location_id = va.location_id)
SELECT c.user_id, c.checkins, c.locations,
       coalesce((SELECT count(*) FROM und WHERE und.user_id = c.user_id), 0) AS friends,
       coalesce((SELECT count(*) FROM met WHERE met.user_id = c.user_id), 0) AS friends_met
FROM (SELECT user_id, count(*) AS checkins, count(DISTINCT location_id) AS locations
      FROM checkins GROUP BY 1) c
"""
