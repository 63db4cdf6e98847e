"""Bridges: links whose removal would split a component, in many graphs at once.

A link is a bridge if no cycle passes through it. Every link gets a random
128-bit value, and every node the exclusive or (XOR) of its links' values. Summed over
one side of a cut, links inside the side cancel out, so what is left are the
links across. A link of a spanning forest is therefore a bridge exactly if the nodes on one
side of it add up to the link's own value (another sum would have to meet it by
chance, one time in 2**128). Links outside the forest lie on a cycle.

The forest grows by contraction: in each round, nodes join a neighbour that
comes before all of its own neighbours. Many of them do at once, so the rounds
grow with the logarithm of the graph and a long chain needs few. Going back
through the rounds, the sum of each side follows from the sum of the contracted
node and from the forest's links that later rounds attached to it. All steps are
joins and partial aggregates on (group, node), and each round's tables are
written to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkin_analytics.operators.social import colocated_pairs, distinct_visits, pair_directions
from checkin_analytics.runtime import cut_lineage


def _value(groups: Sequence[str], seed: int) -> Column:
    return F.xxhash64(*groups, "a", "b", F.lit(seed))


def _contract(links: DataFrame, groups: list[str]) -> list[DataFrame]:
    """The forest's links by round: child, parent, a, b, in_a, in_b, and the sum (x, y) of the child's nodes.

    ``in_a`` and ``in_b`` list the contracted nodes that the link's ends belonged to in each round so far.
    """
    ends = links.withColumns({"x": _value(groups, 1), "y": _value(groups, 2), "node": F.explode(F.array("a", "b"))})
    sums = ends.groupBy(*groups, "node").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    edges = links.select(*groups, F.col("a").alias("u"), F.col("b").alias("v"), "a", "b", F.array("a").alias("in_a"), F.array("b").alias("in_b"))
    edges, sums = cut_lineage(edges), cut_lineage(sums)
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        turned = edges.select(*groups, F.col("v").alias("u"), F.col("u").alias("v"), F.col("b").alias("a"), F.col("a").alias("b"), F.col("in_b").alias("in_a"), F.col("in_a").alias("in_b"))
        both = edges.unionByName(turned)
        # Nodes with many neighbours come first, so that a hub takes all its neighbours at once.
        turn = F.struct((-F.floor(F.log2(F.count("*")))).alias("size"), F.xxhash64("u", F.lit(len(rounds))).alias("hash"), F.col("u").alias("node"))
        turns = cut_lineage(both.groupBy(*groups, "u").agg(turn.alias("turn")))
        first = both.join(turns.withColumnsRenamed({"u": "v", "turn": "other"}), [*groups, "v"]).groupBy(*groups, "u").agg(F.min(F.struct("other", "v", "a", "b", "in_a", "in_b")).alias("to"))
        first = cut_lineage(first.join(turns, [*groups, "u"]))
        centres = first.where("turn < to.other").select(*groups, F.col("u").alias("parent"))
        joining = first.where("turn > to.other").select(*groups, F.col("u").alias("child"), F.col("to.v").alias("parent"), "to.a", "to.b", "to.in_a", "to.in_b")
        joining = joining.join(centres, [*groups, "parent"], "left_semi")
        joined = cut_lineage(joining.join(sums.withColumnRenamed("node", "child"), [*groups, "child"]))
        rounds.append(joined)

        moves = joined.select(*groups, "child", "parent")
        into = lambda rows, node: rows.join(moves.withColumnRenamed("child", node), [*groups, node], "left").withColumn(node, F.coalesce("parent", node)).drop("parent")
        sums = cut_lineage(into(sums, "node").groupBy(*groups, "node").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")))
        moved = into(into(edges, "u"), "v").where("u != v")
        moved = moved.withColumns({"in_a": F.concat("in_a", F.array("u")), "in_b": F.concat("in_b", F.array("v"))})
        # One of several links between two contracted nodes is enough for the forest.
        forth, back = F.struct("a", "b", "in_a", "in_b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("in_b").alias("in_a"), F.col("in_a").alias("in_b"))
        one = moved.groupBy(*groups, F.least("u", "v").alias("low"), F.greatest("u", "v").alias("high")).agg(F.min(F.when(F.col("u") < F.col("v"), forth).otherwise(back)).alias("one"))
        edges = cut_lineage(one.select(*groups, F.col("low").alias("u"), F.col("high").alias("v"), "one.*"))
    return rounds


def bridges(links: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """The links (groups..., a, b), a < b, whose removal alone leaves their two nodes without a path.

    ``links`` holds undirected links; direction, repeats and self-loops do not
    matter. Each group is a graph of its own.
    """
    groups = list(groups)
    ordered = links.where("a != b").select(*groups, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rounds = _contract(cut_lineage(ordered), groups)
    solved: list[DataFrame] = []  # later rounds first
    for level in range(len(rounds) - 1, -1, -1):
        own = rounds[level]
        if solved:
            ends = [later.select(*groups, F.get(side, F.lit(level)).alias("child"), "x", "y") for later in solved for side in ("in_a", "in_b")]
            attached = ends[0]
            for more in ends[1:]:
                attached = attached.unionByName(more)
            attached = attached.groupBy(*groups, "child").agg(F.bit_xor("x").alias("more_x"), F.bit_xor("y").alias("more_y"))
            own = own.join(attached, [*groups, "child"], "left")
            own = own.withColumns({c: F.col(c).bitwiseXOR(F.coalesce(f"more_{c}", F.lit(0))) for c in ("x", "y")}).drop("more_x", "more_y")
            own = cut_lineage(own)
        solved.append(own)
    found = [part.select(*groups, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "x", "y") for part in solved]
    forest = found[0] if found else ordered.select("*", _value(groups, 1).alias("x"), _value(groups, 2).alias("y")).limit(0)
    for part in found[1:]:
        forest = forest.unionByName(part)
    return forest.where((F.col("x") == _value(groups, 1)) & (F.col("y") == _value(groups, 2))).select(*groups, "a", "b")


def community_bridges(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """(location_id, user_id, friend_id): friendships that alone hold a check-in community together, user_id < friend_id."""
    links = colocated_pairs(distinct_visits(checkins), pair_directions(friendships)).select("location_id", "a", "b")
    return bridges(links, ["location_id"]).select("location_id", F.col("a").alias("user_id"), F.col("b").alias("friend_id"))


# Reference SQL (DuckDB dialect): from one end of every link, all visitors reached without using that link.
COMMUNITY_BRIDGES_SQL = """
WITH RECURSIVE
visits AS (SELECT DISTINCT location_id, user_id FROM checkins),
pairs AS (SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b
          FROM friendships WHERE user_id <> friend_id),
links AS MATERIALIZED (
  SELECT x.location_id, p.a, p.b FROM pairs p
  JOIN visits x ON x.user_id = p.a JOIN visits y ON y.user_id = p.b AND y.location_id = x.location_id),
steps AS MATERIALIZED (SELECT location_id, a AS src, b AS dst FROM links UNION ALL SELECT location_id, b, a FROM links),
spread(location_id, a, b, node) AS (
  SELECT location_id, a, b, a FROM links
  UNION
  SELECT r.location_id, r.a, r.b, s.dst FROM spread r JOIN steps s ON s.location_id = r.location_id AND s.src = r.node
  WHERE NOT (s.src = r.a AND s.dst = r.b))
SELECT location_id, a AS user_id, b AS friend_id FROM links
EXCEPT SELECT location_id, a, b FROM spread WHERE node = b
"""
