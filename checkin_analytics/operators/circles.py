"""Circles of friends: groups with many friendships inside and few to others.

A split of the network is judged by its modularity, the share of friendships
inside groups less the share expected by chance. As in the Louvain method (Blondel
et al., "Fast unfolding of communities in large networks", 2008), every node moves
to the neighbouring group that adds most to it, until little is gained; then each
group becomes one node of a smaller network and the search starts again. Here all
nodes weigh their moves at once, in joins and sums. Three quarters of them, drawn
anew each round, may move, so that neighbours don't keep changing places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.operators.components import connected_components
from checkin_analytics.operators.social import undirected_friendships
from checkin_analytics.runtime import cut_lineage

GAIN = 0.0005  # modularity that a level must add for the search to go on
STEP = 0.004  # share of the modularity so far that a round must add, or the groups are merged
MOVING = 3  # quarters of the nodes that may move in a round
FEW = 50_000  # rows about nodes that a join may send to every executor by way of the driver


def _side(rows: DataFrame, size: int) -> DataFrame:
    """A side of a join, kept from the driver when there are many nodes: every round has several joins, which add up."""
    return rows if size <= FEW else rows.hint("merge")


def _weighed(edges: DataFrame, nodes: DataFrame, size: int, whole: int, turn: int) -> DataFrame:
    """The nodes with ``linked``, the weight of their edges into their own group, and ``next``, the group to move to."""
    groups = nodes.select(F.col("node").alias("other"), F.col("group").alias("to"))
    links = edges.join(_side(groups, size), "other").groupBy("node", "to").agg(F.sum("weight").alias("linked"))
    totals = cut_lineage(nodes.groupBy("group").agg(F.sum("degree").alias("total")))
    own = nodes.join(_side(totals, size), "group")
    offers = links.join(_side(totals.withColumnRenamed("group", "to"), size), "to")
    offers = offers.join(_side(nodes.select("node", "group", "degree"), size), "node")
    away = F.col("to") != F.col("group")
    gain = F.col("linked") - F.col("degree") * F.col("total") / whole
    best = offers.groupBy("node").agg(
        F.max(F.when(away, F.struct(gain.alias("gain"), (-F.col("to")).alias("to")))).alias("best"),
        F.coalesce(F.max(F.when(~away, F.col("linked"))), F.lit(0)).alias("linked"),
    )
    stay = F.col("linked") - F.col("degree") * (F.col("total") - F.col("degree")) / whole
    moves = (F.col("best.gain") > stay) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(4)) < MOVING)
    return own.join(_side(best, size), "node", "left").select(
        "node", "group", "degree", "inside",
        F.coalesce("linked", F.lit(0)).alias("linked"),
        F.when(moves, -F.col("best.to")).otherwise(F.col("group")).alias("next"),
    )


def _modularity(nodes: DataFrame, whole: int) -> float:
    groups = nodes.groupBy("group").agg(F.sum(F.col("inside") + F.col("linked")).alias("inside"), F.sum("degree").alias("degree"))
    return groups.agg(F.sum(F.col("inside") / whole - (F.col("degree") / whole) ** 2)).first()[0]


def _moved(edges: DataFrame, nodes: DataFrame, size: int, whole: int) -> tuple[DataFrame, float]:
    """The nodes in the best groups found by moving single nodes, and the modularity of these groups."""
    best, reached, turn = None, None, 0
    while True:
        weighed = cut_lineage(_weighed(edges, nodes, size, whole, turn))
        now = _modularity(weighed, whole)
        gained = now - reached if best is not None else 1.0
        if gained > 0:
            best, reached = weighed, now
        if gained < max(GAIN, STEP * now):
            return best, reached
        nodes = weighed.select("node", F.col("next").alias("group"), "degree", "inside")
        turn += 1


def friend_circles(friendships: DataFrame) -> DataFrame:
    """(user_id, circle_id, circle_size) of every user with a friend; a circle is named by its smallest user.

    Repeated rows, the direction of a row and friendships with oneself don't
    matter. The members of a circle are connected by friendships inside it.
    """
    friends = cut_lineage(undirected_friendships(friendships))
    whole = friends.count()
    edges = friends.select(F.col("user_id").alias("node"), F.col("friend_id").alias("other"), F.lit(1).cast("long").alias("weight"))
    nodes = cut_lineage(edges.groupBy("node").agg(F.sum("weight").alias("degree")))
    nodes = nodes.select("node", F.col("node").alias("group"), "degree", F.lit(0).cast("long").alias("inside"))
    users = nodes.select(F.col("node").alias("user_id"), "group")
    everyone = size = nodes.count()
    reached = -1.0
    while whole:
        found, now = _moved(edges, nodes, size, whole)
        if now - reached < GAIN:
            break
        reached = now
        group = found.select("node", "group")
        users = cut_lineage(users.withColumnRenamed("group", "node").join(_side(group, size), "node").select("user_id", "group"))
        ends = edges.join(_side(group, size), "node").join(_side(group.toDF("other", "to"), size), "other").where(F.col("group") != F.col("to"))
        edges = cut_lineage(ends.groupBy(F.col("group").alias("node"), F.col("to").alias("other")).agg(F.sum("weight").alias("weight")))
        nodes = found.groupBy("group").agg(F.sum("degree").alias("degree"), F.sum(F.col("inside") + F.col("linked")).alias("inside"))
        nodes = cut_lineage(nodes.select(F.col("group").alias("node"), "group", "degree", "inside"))
        size = nodes.count()
    # A group can fall apart when a node that held it together leaves; its parts are circles of their own.
    ends = friends.join(_side(users, everyone), "user_id").join(_side(users.toDF("friend_id", "to"), everyone), "friend_id").where(F.col("group") == F.col("to"))
    parts = connected_components(ends.select("user_id", "friend_id"), (), "user_id", "friend_id")
    circles = cut_lineage(
        users.join(_side(parts.withColumnRenamed("node", "user_id"), everyone), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("circle_id"))
    )
    sizes = circles.groupBy("circle_id").agg(F.count(F.lit(1)).alias("circle_size"))
    return circles.join(_side(sizes, everyone), "circle_id").select(
        "user_id", "circle_id", "circle_size"
    )
