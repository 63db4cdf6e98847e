"""Check-in communities: at each location, visitors connected through friendships.

At location L the vertices are L's distinct visitors; two visitors are linked
when either lists the other as a friend. A community is a connected component
of that graph, so a path may pass only through visitors of L (components of the
whole friendship network, grouped by location, would be wrong). A visitor
without linked visitors is a community of one. Each community is named by its
smallest user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.operators.components import connected_components
from checkin_analytics.operators.rankings import ranked
from checkin_analytics.operators.social import colocated_pairs, distinct_visits, pair_directions
from checkin_analytics.runtime import cut_lineage


def members_from_visits(visits: DataFrame, links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(location_id, user_id, community_id) for distinct ``visits`` and undirected ``links``.

    ``links`` holds co-located pairs (location_id, a, b).
    """
    labels = connected_components(links, ["location_id"], "a", "b", max_rounds=max_rounds)
    labels = labels.withColumnRenamed("node", "user_id")
    return visits.join(labels, ["location_id", "user_id"], "left").select(
        "location_id", "user_id", F.coalesce("component", "user_id").alias("community_id")
    )


def community_members(
    checkins: DataFrame, friendships: DataFrame, max_rounds: int | None = None
) -> DataFrame:
    """Every distinct visit labelled with its community at that location."""
    visits = distinct_visits(checkins)
    links = colocated_pairs(visits, pair_directions(friendships)).select("location_id", "a", "b")
    return members_from_visits(visits, links, max_rounds)


def sizes_of(members: DataFrame) -> DataFrame:
    """(location_id, community_id, community_size) from community labels."""
    return members.groupBy("location_id", "community_id").agg(
        F.count(F.lit(1)).alias("community_size")
    )


def community_sizes(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """Number of members of every community at every location."""
    return sizes_of(community_members(checkins, friendships))


def largest_communities(
    checkins: DataFrame, friendships: DataFrame, directed: bool = False
) -> DataFrame:
    """Every visited location with the size of its largest community, most first.

    With ``directed`` the friendship rows are followed only as listed, and the
    size is the largest one-way reach of a visitor (see ``reach.largest_reach``).
    """
    if directed:
        from checkin_analytics.operators.reach import largest_reach

        return largest_reach(checkins, friendships)
    largest = largest_from_visits(distinct_visits(checkins), pair_directions(friendships))
    return ranked(largest, "largest_community_size", "location_id")


def largest_from_visits(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """(location_id, largest_community_size) for distinct visits and undirected pairs, unordered.

    Only sizes are needed: the largest community is the largest component of
    linked visitors, or 1 where no visitor has a linked visitor, so the visits
    are not joined to the labels. ``pairs`` come from ``pair_directions``.
    """
    biggest = largest_linked(colocated_pairs(visits, pairs))
    locations = visits.select("location_id").distinct()
    return locations.join(biggest, "location_id", "left").select(
        "location_id", F.coalesce("n", F.lit(1)).cast("long").alias("largest_community_size")
    )


def largest_linked(pairs: DataFrame) -> DataFrame:
    """(location_id, n): size of the largest community of every location with co-located pairs."""
    labels = connected_components(pairs.select("location_id", "a", "b"), ["location_id"], "a", "b")
    return (
        labels.groupBy("location_id", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("location_id")
        .agg(F.max("n").alias("n"))
    )


def largest_community_members(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """Members of each location's largest community (ties: smallest community id)."""
    members = community_members(checkins, friendships)
    sizes = sizes_of(members)
    best = sizes.groupBy("location_id").agg(
        F.max(F.struct(F.col("community_size"), (-F.col("community_id")).alias("neg_id"))).alias("best")
    ).select(
        "location_id",
        (-F.col("best.neg_id")).alias("community_id"),
        F.col("best.community_size").alias("community_size"),
    )
    return members.join(best, ["location_id", "community_id"]).select(
        "location_id", "user_id", "community_id", "community_size"
    )


def _linked_component_sizes(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """(location_id, component, n): sizes of the communities with at least two members.

    Visitors without a linked visitor are communities of one and are not
    listed; callers count them from the visitor totals.
    """
    visits = distinct_visits(checkins)
    links = colocated_pairs(visits, pair_directions(friendships)).select("location_id", "a", "b")
    labels = connected_components(links, ["location_id"], "a", "b")
    return labels.groupBy("location_id", "component").agg(F.count(F.lit(1)).alias("n"))


def _linked_summary(checkins: DataFrame, components: DataFrame) -> DataFrame:
    """Per location: visitors, linked communities, linked visitors and the largest size.

    ``components`` comes from :func:`_linked_component_sizes`.
    """
    linked = components.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("linked_communities"),
        F.sum("n").alias("linked_visitors"),
        F.max("n").alias("largest_linked"),
    )
    visitors = distinct_visits(checkins).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("visitors")
    )
    return visitors.join(linked, "location_id", "left").select(
        "location_id",
        "visitors",
        F.coalesce("linked_communities", F.lit(0)).alias("linked_communities"),
        F.coalesce("linked_visitors", F.lit(0)).alias("linked_visitors"),
        F.coalesce("largest_linked", F.lit(1)).alias("largest_community_size"),
    )


def community_size_histogram(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """How many communities of each size exist across all locations.

    Linked communities are counted from their component sizes; every visitor
    without a linked visitor adds one community of size 1.
    """
    components = _linked_component_sizes(checkins, friendships)
    linked = components.select(
        F.col("n").alias("community_size"), F.lit(1).cast("long").alias("k")
    )
    singles = _linked_summary(checkins, components).select(
        F.lit(1).cast("long").alias("community_size"),
        (F.col("visitors") - F.col("linked_visitors")).cast("long").alias("k"),
    )
    return (
        linked.unionByName(singles)
        .groupBy("community_size")
        .agg(F.sum("k").alias("communities"))
        .where(F.col("communities") > 0)
    )


def location_profile(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per location: check-ins, distinct visitors, communities and largest community size.

    Computed from component sizes and visitor counts: visitors without a
    linked visitor are communities of one.
    """
    summary = _linked_summary(checkins, _linked_component_sizes(checkins, friendships))
    activity = checkins.groupBy("location_id").agg(F.count(F.lit(1)).alias("checkins"))
    return activity.join(summary, "location_id").select(
        "location_id",
        "checkins",
        "visitors",
        (
            F.col("linked_communities") + F.col("visitors") - F.col("linked_visitors")
        ).cast("long").alias("communities"),
        F.col("largest_community_size").cast("long"),
    )


def friend_graph_components(friendships: DataFrame) -> DataFrame:
    """Components of the whole undirected friendship network, ignoring locations.

    One row per user id in either column: (user_id, component_id, component_size),
    the component named by its smallest user id. Users seen only in self-loops
    are components of one.
    """
    users = (
        friendships.select(F.col("user_id"))
        .unionByName(friendships.select(F.col("friend_id").alias("user_id")))
        .distinct()
    )
    labels = connected_components(friendships, [], "user_id", "friend_id")
    labelled = users.join(labels.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id")
    )
    labelled = cut_lineage(labelled)
    # Written out, so that the join can be split where one component holds most users.
    sizes = cut_lineage(labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")))
    return labelled.join(sizes, "component_id").select("user_id", "component_id", "component_size")


# Reference SQL (DuckDB dialect). Components by recursive propagation: every
# visitor with no smaller linked visitor seeds its own id, ids spread only to
# larger visitors, and a visitor's community is the smallest id that reaches it.
COMMUNITY_SQL_PREFIX = """
WITH RECURSIVE
visits AS (SELECT DISTINCT location_id, user_id FROM checkins),
links AS (SELECT user_id, friend_id FROM friendships WHERE user_id <> friend_id
          UNION SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id),
colocated AS MATERIALIZED (
  SELECT a.location_id, f.user_id, f.friend_id FROM visits a
  JOIN links f ON f.user_id = a.user_id
  JOIN visits b ON b.location_id = a.location_id AND b.user_id = f.friend_id),
spread(location_id, user_id, root) AS (
  SELECT location_id, user_id, user_id FROM visits v
  WHERE NOT EXISTS (
    SELECT 1 FROM colocated e
    WHERE e.location_id = v.location_id AND e.user_id = v.user_id AND e.friend_id < v.user_id)
  UNION
  SELECT e.location_id, e.friend_id, r.root
  FROM spread r JOIN colocated e ON e.location_id = r.location_id AND e.user_id = r.user_id
  WHERE r.root < e.friend_id),
members AS (SELECT location_id, user_id, min(root) AS community_id FROM spread GROUP BY 1, 2),
sizes AS (SELECT location_id, community_id, count(*) AS community_size FROM members GROUP BY 1, 2)
"""

COMMUNITY_MEMBERS_SQL = COMMUNITY_SQL_PREFIX + "SELECT * FROM members"

COMMUNITY_SIZES_SQL = COMMUNITY_SQL_PREFIX + "SELECT * FROM sizes"

LARGEST_COMMUNITIES_SQL = COMMUNITY_SQL_PREFIX + """
SELECT location_id, max(community_size) AS largest_community_size
FROM sizes GROUP BY 1 ORDER BY 2 DESC, 1
"""

LARGEST_COMMUNITY_MEMBERS_SQL = COMMUNITY_SQL_PREFIX + """
, best AS (
  SELECT location_id, community_id, community_size FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id
                                 ORDER BY community_size DESC, community_id) AS r FROM sizes)
  WHERE r = 1)
SELECT m.location_id, m.user_id, m.community_id, b.community_size
FROM members m JOIN best b USING (location_id, community_id)
"""

COMMUNITY_SIZE_HISTOGRAM_SQL = COMMUNITY_SQL_PREFIX + """
SELECT community_size, count(*) AS communities FROM sizes GROUP BY 1
"""

LOCATION_PROFILE_SQL = COMMUNITY_SQL_PREFIX + """
SELECT c.location_id, c.checkins, s.visitors, s.communities, s.largest_community_size
FROM (SELECT location_id, count(*) AS checkins FROM checkins GROUP BY 1) c
JOIN (SELECT location_id, CAST(sum(community_size) AS BIGINT) AS visitors,
             count(*) AS communities, max(community_size) AS largest_community_size
      FROM sizes GROUP BY 1) s USING (location_id)
"""

FRIEND_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE
users AS (SELECT user_id FROM friendships UNION SELECT friend_id FROM friendships),
links AS (SELECT user_id, friend_id FROM friendships WHERE user_id <> friend_id
          UNION SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id),
spread(user_id, root) AS (
  SELECT user_id, user_id FROM users u
  WHERE NOT EXISTS (SELECT 1 FROM links e WHERE e.user_id = u.user_id AND e.friend_id < u.user_id)
  UNION
  SELECT e.friend_id, r.root FROM spread r JOIN links e ON e.user_id = r.user_id
  WHERE r.root < e.friend_id),
members AS (SELECT user_id, min(root) AS component_id FROM spread GROUP BY 1)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM members
"""
