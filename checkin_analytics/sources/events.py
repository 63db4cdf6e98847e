"""Stand-in check-ins and friendships built from a generic event log.

The event log (event_id, ts, user_id, event_type, value, props) has no places
or friendships of its own, so the jobs can be run on it through a fixed rule:

* one check-in per event, by the event's user, at the location given by the
  integer value of key ``k`` in the JSON text ``props``, at time ``ts``;
* user a lists user b as a friend when an event of a with type ``signup`` has
  id e and an event of b with type ``purchase`` has id e + 1, a != b.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _required_user(c: str = "user_id") -> F.Column:
    return F.coalesce(
        F.col(c).cast("long"), F.raise_error(F.lit("event has a null user_id")).cast("long")
    )


def _required_place() -> F.Column:
    """Key ``k`` of ``props``; a number in quotes is text, not an integer."""
    message = F.concat(F.lit("event props key k is not an integer: "), F.coalesce("props", F.lit("<null>")))
    return F.coalesce(F.from_json("props", "k BIGINT")["k"], F.raise_error(message).cast("long"))


def checkins_from_events(events: DataFrame) -> DataFrame:
    """One stand-in check-in per event; checkin_time is the event timestamp.

    A null user or props without an integer ``k`` fails only the queries that
    read that column.
    """
    ts = F.coalesce(F.col("ts"), F.raise_error(F.lit("event has a null ts")).cast(events.schema["ts"].dataType))
    return events.select(
        _required_user().alias("user_id"),
        ts.alias("checkin_time"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        _required_place().alias("location_id"),
    )


def one_way_friendships_from_events(events: DataFrame) -> DataFrame:
    """Distinct listed pairs (user_id -> friend_id) from signup/purchase successions."""
    signups = events.where(F.col("event_type") == "signup").select(
        (F.col("event_id") + 1).alias("next_id"), _required_user().alias("user_id")
    )
    purchases = events.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("next_id"), _required_user().alias("friend_id")
    )
    return (
        signups.join(purchases, "next_id")
        .where(F.col("user_id") != F.col("friend_id"))
        .select("user_id", "friend_id")
        .distinct()
    )


def friendships_from_events(events: DataFrame) -> DataFrame:
    """The stand-in pairs listed in both directions (an undirected network)."""
    one_way = one_way_friendships_from_events(events)
    return one_way.unionByName(
        one_way.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    ).distinct()
