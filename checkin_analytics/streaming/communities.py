"""Check-in communities kept current from a stream, without recomputing what is known.

The state holds, for every group (a location, or a location and day), each
visitor's community when they arrived, where communities that have since merged
went, and the size of each that has more than one member. A batch only links its new
visitors: their friends among the known visitors stand for whole communities, so the
component search runs on new links alone, however large the communities are that they join.

Communities are named by their smallest member. Names only fall and sizes only
grow, so the current value of a key is its lowest name or largest size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkin_analytics.operators.components import connected_components
from checkin_analytics.operators.social import colocated_pairs
from checkin_analytics.runtime import cut_lineage, temporary_tables
from checkin_analytics.streaming.versions import VersionedTable

MEMBER, MERGED, SIZE, LARGEST = "member", "merged", "size", "largest"


def community_state(spark: SparkSession, path: str, groups: dict[str, str]) -> VersionedTable:
    """The stored communities; ``groups`` gives names and types of the columns that make a group."""

    def merge(rows: DataFrame) -> DataFrame:
        falls = F.col("kind").isin(MEMBER, MERGED)
        values = rows.groupBy(*groups, "node", "kind").agg(F.min("value").alias("low"), F.max("value").alias("high"))
        return values.select(*groups, "node", F.when(falls, F.col("low")).otherwise(F.col("high")).alias("value"), "kind")

    schema = ", ".join(f"{name} {kind}" for name, kind in groups.items()) + ", node BIGINT, value BIGINT, kind STRING"
    return VersionedTable(spark, path, schema, merge)


def _of(state: VersionedTable, groups: list[str], kind: str, name: str) -> DataFrame:
    """The current rows of one kind, their value under the given name."""
    return state.current().where(F.col("kind") == kind).select(*groups, "node", F.col("value").alias(name))


def _met(new: DataFrame, before: DataFrame, friends: DataFrame, groups: list[str]) -> DataFrame:
    """(groups..., a, then): new visitors with the first community of each friend who was there before.

    Every pair of friends is spread over the visits of the one who has fewer. Each way is
    written out by itself: both shuffle all earlier visits, and only one such copy is on disk at a time.
    """
    count = lambda visits, user, n: cut_lineage(visits.groupBy(F.col("node").alias(user)).agg(F.count(F.lit(1)).alias(n)))
    pairs = friends.join(count(new, "user_id", "arrived"), "user_id").join(count(before, "friend_id", "present"), "friend_id")
    pairs = cut_lineage(pairs)
    arriving, present = new.withColumnRenamed("node", "user_id"), before.withColumnRenamed("node", "friend_id")
    few = pairs.where("arrived <= present").select("user_id", "friend_id").join(arriving, "user_id").join(present, [*groups, "friend_id"])
    many = pairs.where("arrived > present").select("user_id", "friend_id").join(present, "friend_id").join(arriving, [*groups, "user_id"])
    met = lambda rows: cut_lineage(rows.select(*groups, F.col("user_id").alias("a"), "then").distinct())
    return met(few).unionByName(met(many))


def _arrivals(state: VersionedTable, groups: list[str], visitors: DataFrame, friends: DataFrame) -> DataFrame:
    """(groups..., node, arrived, component): new visitors, and the known communities that they link, under their names.

    ``arrived`` is null for known communities, ``component`` for new visitors without friends there.
    """
    spark = visitors.sparkSession
    with temporary_tables(spark) as keep:
        before = cut_lineage(_of(state, groups, MEMBER, "then"))
        new = visitors.distinct()
        first = before.isEmpty()
        new = cut_lineage(new if first else new.join(before, [*groups, "node"], "left_anti"))
        with temporary_tables(spark) as keep_found:
            pairs = friends.where("user_id < friend_id").toDF("a", "b")
            links = colocated_pairs(new.withColumnRenamed("node", "user_id"), pairs, groups)
            if not first:
                merged = _of(state, groups, MERGED, "into").withColumnRenamed("node", "then")
                known = _met(new, before, friends, groups).join(merged, [*groups, "then"], "left")
                links = cut_lineage(links).unionByName(known.select(*groups, "a", F.coalesce("into", "then").alias("b")))
            found = keep_found(connected_components(links, groups, "a", "b"))
        return keep(new.withColumn("arrived", F.lit(True)).join(found, [*groups, "node"], "full"))


def _changes(state: VersionedTable, groups: list[str], visitors: DataFrame, friends: DataFrame) -> DataFrame:
    """State rows that new visitors (groups..., node) bring about."""
    everyone = _arrivals(state, groups, visitors, friends)
    new = everyone.where("arrived")
    members = new.select(*groups, "node", F.coalesce("component", "node").alias("component"))
    joined = everyone.where("arrived IS NULL").join(_of(state, groups, SIZE, "n"), [*groups, "node"], "left")
    joined = cut_lineage(joined.select(*groups, "node", "component", F.coalesce("n", F.lit(1).cast("long")).alias("n")))
    moved = joined.where("component != node").select(*groups, "node", "component")
    # Communities that had merged into one that moves now go on with it.
    followers = _of(state, groups, MERGED, "into").join(moved.withColumnRenamed("node", "into"), [*groups, "into"]).select(*groups, "node", "component")
    one = F.lit(1).cast("long").alias("n")
    counted = joined.select(*groups, "component", "n").unionByName(new.where("component IS NOT NULL").select(*groups, "component", one))
    sizes = cut_lineage(counted.groupBy(*groups, "component").agg(F.sum("n").alias("n")))
    largest = sizes.select(*groups, "n").unionByName(new.select(*groups, one)).groupBy(*groups).agg(F.max("n").alias("n"))

    row = lambda rows, node, value, kind: rows.select(*groups, node, F.col(value).alias("value"), F.lit(kind).alias("kind"))
    return (
        row(members, F.col("node"), "component", MEMBER)
        .unionByName(row(moved.unionByName(followers), F.col("node"), "component", MERGED))
        .unionByName(row(sizes, F.col("component").alias("node"), "n", SIZE))
        .unionByName(row(largest, F.lit(0).cast("long").alias("node"), "n", LARGEST))
    )


def community_batches(
    state: VersionedTable, groups: Sequence[str], visitors_of: Callable[[DataFrame], DataFrame], friends: DataFrame, publish: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """What to do with each batch: store its changes, then ``publish`` the largest sizes that changed.

    ``visitors_of`` gives the visitors (groups..., node) of a batch of check-ins;
    ``friends`` lists every friend pair both ways.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            if not state.has(batch_id):
                state.add(_changes(state, list(groups), visitors_of(batch), friends), batch_id)
            changed = state.changes(batch_id).where(F.col("kind") == LARGEST)
            publish(changed.select(*groups, F.col("value").alias("largest_community_size")), batch_id)

    return write
