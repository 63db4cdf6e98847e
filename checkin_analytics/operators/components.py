"""Connected components of many graphs at once, as DataFrame joins and aggregates.

Each graph is identified by its group columns (e.g. ``location_id``), so the
components of every location's friendship subgraph are found in one pass over
all locations. The algorithm alternates the *large-star* and *small-star*
steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converge in O(log^2 n) rounds. Every step is a grouped
minimum (partial aggregation, so a hub node is no hot spot) and an equi-join.

Edges are stored once, oriented from the larger node ``hi`` to the smaller
node ``lo``. The search has converged when the edges form stars: every node
has at most one smaller neighbour and no node is both a star's centre and a
leaf. Then each star is a whole component and its centre is the component's
smallest node. The edge set is checkpointed each round in the shared
checkpoint folder, so the plan and any recomputation stay one round deep.
Graphs (groups) that have converged are set aside after each round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.runtime import cut_lineage, temporary_tables


class ComponentsNotConverged(RuntimeError):
    """Raised when a round limit is reached before the search converged."""


def _oriented(edges: DataFrame, groups: list[str], src: str, dst: str) -> DataFrame:
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(
            *groups,
            F.greatest(src, dst).alias("hi"),
            F.least(src, dst).alias("lo"),
        )
        .distinct()
    )


def _lowest(edges: DataFrame, groups: list[str]) -> DataFrame:
    """The smallest neighbour of every node that has a smaller one, written out.

    A join with the written table can be split at run time where one node has
    a large share of all edges. A join with the aggregate itself cannot, as its
    partitions must hold each key whole.
    """
    return cut_lineage(edges.groupBy(*groups, "hi").agg(F.min("lo").alias("m")))


def _large_star(edges: DataFrame, groups: list[str]) -> DataFrame:
    """Attach every larger neighbour of u to the smallest node around u.

    The result may repeat an edge; the small-star step that always follows
    only takes minima and joins, and removes repeats at its end.
    """
    lowest = _lowest(edges, groups).withColumnRenamed("hi", "lo")
    joined = edges.join(lowest, [*groups, "lo"], "left")
    return joined.select(*groups, "hi", F.coalesce("m", "lo").alias("lo"))


def _small_star(edges: DataFrame, groups: list[str]) -> DataFrame:
    """Attach u and its smaller neighbours to the smallest of them."""
    lowest = _lowest(edges, groups)
    joined = edges.join(lowest, [*groups, "hi"])
    moved = joined.where(F.col("lo") != F.col("m")).select(
        *groups, F.col("lo").alias("hi"), F.col("m").alias("lo")
    )
    kept = lowest.select(*groups, "hi", F.col("m").alias("lo"))
    return moved.unionByName(kept).distinct()


def _star_violations(edges: DataFrame, groups: list[str]) -> DataFrame:
    """Nodes with two smaller neighbours, or that are both a centre and a leaf."""
    as_leaf = edges.select(*groups, F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    as_centre = edges.select(*groups, F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    roles = as_leaf.unionByName(as_centre).groupBy(*groups, "node").agg(
        F.sum("up").alias("up"), F.max("down").alias("down")
    )
    return roles.where((F.col("up") > 1) | ((F.col("up") >= 1) & (F.col("down") == 1)))


def connected_components(
    edges: DataFrame,
    groups: Sequence[str] = (),
    src: str = "src",
    dst: str = "dst",
    max_rounds: int | None = None,
) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` holds undirected edges (groups..., src, dst); direction,
    duplicates and self-loops do not matter. Returns (groups..., node,
    component). Nodes without edges are not in the result: callers add them
    as components of one. Raises :class:`ComponentsNotConverged` when
    ``max_rounds`` is given and reached; labels are never returned unconverged.

    With group columns, a group whose edges already form stars is final: it is
    set aside and later rounds only process the groups still changing, so a
    few large graphs do not make every small one pay for their extra rounds.
    """
    groups = list(groups)
    # Materialized once: every round step reads its input twice (a grouped
    # minimum and a join), which would otherwise recompute the edge query.
    active = cut_lineage(_oriented(edges, groups, src, dst))
    finished: list[DataFrame] = []
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise ComponentsNotConverged(
                f"connected components did not converge within {max_rounds} rounds"
            )
        with temporary_tables(edges.sparkSession) as keep:
            current = keep(_small_star(cut_lineage(_large_star(active, groups)), groups))
        violations = _star_violations(current, groups)
        if not groups:
            if violations.isEmpty():
                finished.append(current)
                break
            active = current
            continue
        unsettled = cut_lineage(violations.select(*groups).distinct())
        if unsettled.isEmpty():
            finished.append(current)
            break
        finished.append(current.join(unsettled, groups, "left_anti"))
        active = current.join(unsettled, groups, "left_semi")
    stars = finished[0]
    for part in finished[1:]:
        stars = stars.unionByName(part)
    leaves = stars.select(*groups, F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = stars.select(*groups, F.col("lo").alias("node"), F.col("lo").alias("component"))
    return leaves.unionByName(centres).distinct()
