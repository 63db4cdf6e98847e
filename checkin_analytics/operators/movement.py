"""Check-ins in the order of time: where visitors go next, and who follows their friends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkin_analytics.functions import parse_instant
from checkin_analytics.operators.social import colocated_pairs, pair_directions
from checkin_analytics.runtime import cut_lineage

EARTH_KM = 6371  # radius of the sphere that distances are measured on


def _moves_in_tasks(ordered: DataFrame) -> DataFrame:
    """Counted moves between neighbouring rows of each task, and one row with the ends of every task.

    ``ordered`` holds user_id and location_id. In a row with ``part``, the task's last
    location stands first and its first location second.
    """
    names = ["from_location_id", "to_location_id", "moves", "part", "first_user", "last_user"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = np.stack([batch.column("user_id").to_numpy(), batch.column("location_id").to_numpy()], axis=1)
            first = rows[0] if first is None else first
            rows = rows if last is None else np.concatenate([last[None], rows])
            last = rows[-1]
            moved = (rows[1:, 0] == rows[:-1, 0]) & (rows[1:, 1] != rows[:-1, 1])
            pairs, counts = np.unique(np.stack([rows[:-1, 1], rows[1:, 1]], axis=1)[moved], axis=0, return_counts=True)
            none = pa.nulls(len(pairs), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(counts), none, none, none], names)
        if first is not None:
            ends = (last[1], first[1], 0, TaskContext.get().partitionId(), first[0], last[0])
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in ends], names)

    return ordered.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def location_moves(checkins: DataFrame) -> DataFrame:
    """(from_location_id, to_location_id, moves): how often a user's next check-in was at another location.

    All check-ins are sorted by user, time and location over all tasks, so a busy
    user's may lie in several; the step from one task to the next is added from
    the tasks' first and last rows.
    """
    timed = checkins.select("user_id", parse_instant("checkin_time").alias("at"), "location_id")
    ordered = timed.repartitionByRange("user_id", "at", "location_id").sortWithinPartitions("user_id", "at", "location_id")
    counted = cut_lineage(_moves_in_tasks(ordered.select("user_id", "location_id")))
    before = Window.orderBy("part")  # one row a task
    ends = counted.where("part IS NOT NULL").select(
        F.lag("from_location_id").over(before).alias("from_location_id"),
        "to_location_id",
        F.lit(1).cast("long").alias("moves"),
        (F.lag("last_user").over(before) == F.col("first_user")).alias("same"),
    )
    across = ends.where("same AND from_location_id != to_location_id").drop("same")
    inside = counted.where("part IS NULL").select("from_location_id", "to_location_id", "moves")
    return inside.unionByName(across).groupBy("from_location_id", "to_location_id").agg(F.sum("moves").alias("moves"))


def _hops(ordered: DataFrame) -> DataFrame:
    """Each row of (user_id, at, latitude, longitude) beside the one before it, if that is the same user's.

    A row with ``part`` holds a task's first row beside its last.
    """
    names = ["user_id", "at", "latitude", "longitude"]
    schema = "user_id long, at long, latitude double, longitude double"
    both = f"{schema}, {', '.join('from_' + column for column in schema.split(', '))}, part long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None

        def beside(rows: pa.Table, before: pa.Table, part: int | None) -> Iterator[pa.RecordBatch]:
            columns = {**{n: rows[n] for n in names}, **{f"from_{n}": before[n] for n in names}}
            yield from pa.table({**columns, "part": pa.array([part] * len(rows), pa.int64())}).combine_chunks().to_batches()

        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([batch])
            first = rows.slice(0, 1) if first is None else first
            rows = rows if last is None else pa.concat_tables([last, rows])
            last = rows.slice(len(rows) - 1)
            users = rows["user_id"].to_numpy()
            same = pa.array(users[1:] == users[:-1])
            yield from beside(rows.slice(1).filter(same), rows.slice(0, len(rows) - 1).filter(same), None)
        if first is not None:
            yield from beside(first, last, TaskContext.get().partitionId())

    return ordered.select(names).mapInArrow(run, both)


def user_travel(checkins: DataFrame) -> DataFrame:
    """(user_id, km, longest_km, too_fast): distances between each user's check-ins in the order of time.

    ``too_fast`` counts moves over 1 km that would take more than 1,000 km/h.
    Check-ins without coordinates, or with impossible or zero ones, are passed over;
    users with fewer than two others have 0 throughout.
    """
    usable = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"
    order = ["user_id", "at", "location_id", "latitude", "longitude"]
    timed = checkins.select("user_id", F.unix_micros(parse_instant("checkin_time")).alias("at"), "location_id", "latitude", "longitude").where(usable)
    hops = cut_lineage(_hops(timed.repartitionByRange(*order).sortWithinPartitions(*order)))
    before = Window.orderBy("part")  # one row a task
    ends = hops.where("part IS NOT NULL").withColumns({c: F.lag(c).over(before) for c in hops.columns if c.startswith("from_")})
    moves = hops.where("part IS NULL").unionByName(ends.where("from_user_id = user_id"))
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    across = half("latitude", "from_latitude") + F.cos(F.radians("latitude")) * F.cos(F.radians("from_latitude")) * half("longitude", "from_longitude")
    moves = moves.select("user_id", (F.asin(F.sqrt(F.least(across, F.lit(1.0)))) * 2 * EARTH_KM).alias("km"), ((F.col("at") - F.col("from_at")) / 3.6e9).alias("hours"))
    travelled = moves.groupBy("user_id").agg(F.sum("km").alias("km"), F.max("km").alias("longest_km"), F.count_if(F.expr("km > 1 AND km > 1000 * hours")).alias("too_fast"))
    return checkins.select("user_id").distinct().join(travelled, "user_id", "left").na.fill(0)


def friend_led_visits(checkins: DataFrame, friendships: DataFrame) -> DataFrame:
    """(location_id, visitors, friend_led_visitors): how many visitors first came after a friend had been there."""
    timed = checkins.select("location_id", "user_id", parse_instant("checkin_time").alias("at"))
    firsts = cut_lineage(timed.groupBy("location_id", "user_id").agg(F.min("at").alias("at")))
    both = colocated_pairs(firsts.select("location_id", "user_id"), pair_directions(friendships))
    of = lambda side: firsts.select("location_id", F.col("user_id").alias(side), F.col("at").alias(f"at_{side}"))
    met = both.select("location_id", "a", "b").join(of("a"), ["location_id", "a"]).join(of("b"), ["location_id", "b"])
    later = F.when(F.col("at_a") > F.col("at_b"), F.col("a")).otherwise(F.col("b"))
    led = met.where("at_a != at_b").select("location_id", later.alias("user_id")).distinct()
    led = led.groupBy("location_id").agg(F.count("*").alias("friend_led_visitors"))
    visitors = firsts.groupBy("location_id").agg(F.count("*").alias("visitors"))
    return visitors.join(led, "location_id", "left").select(
        "location_id", "visitors", F.coalesce("friend_led_visitors", F.lit(0)).cast("long").alias("friend_led_visitors")
    )


def monthly_retention(checkins: DataFrame) -> DataFrame:
    """(joined_month, months_later, active_users): how many of those who first came in a month were active in each month after.

    Months are UTC calendar months; every one up to the latest in the log is
    listed. A user's months are gathered once, so each user is one row of the shuffle at most per task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_instant("checkin_time")) / 86_400).cast("int"))
    month = F.year(day) * 12 + F.month(day) - 1
    users = checkins.select("user_id", month.alias("month")).groupBy("user_id").agg(F.collect_set("month").alias("months"))
    active = users.select(F.array_min("months").alias("joined"), F.explode("months").alias("month"))
    counts = active.groupBy("joined", "month").agg(F.count("*").alias("active_users"))
    latest = F.max("month").over(Window.partitionBy())  # over a row for each two months
    listed = counts.select("joined", latest.alias("latest")).distinct().select("joined", F.explode(F.sequence("joined", "latest")).alias("month"))
    return listed.join(counts, ["joined", "month"], "left").select(
        F.make_date(F.floor(F.col("joined") / 12).cast("int"), F.col("joined") % 12 + 1, F.lit(1)).alias("joined_month"),
        (F.col("month") - F.col("joined")).alias("months_later"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
    )


# Reference SQL (DuckDB dialect).
LOCATION_MOVES_SQL = """
SELECT location_id AS from_location_id, next_id AS to_location_id, count(*) AS moves FROM (
  SELECT location_id, lead(location_id) OVER (
    PARTITION BY user_id ORDER BY CAST(checkin_time AS TIMESTAMPTZ), location_id) AS next_id FROM checkins)
WHERE next_id <> location_id GROUP BY 1, 2
"""

FRIEND_LED_VISITS_SQL = """
WITH firsts AS (
  SELECT location_id, user_id, min(CAST(checkin_time AS TIMESTAMPTZ)) AS at FROM checkins GROUP BY 1, 2),
und AS (SELECT user_id, friend_id FROM friendships WHERE user_id <> friend_id
        UNION SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id)
SELECT location_id, count(*) AS visitors,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM und JOIN firsts g ON g.user_id = und.friend_id
         WHERE und.user_id = f.user_id AND g.location_id = f.location_id AND g.at < f.at)) AS friend_led_visitors
FROM firsts f GROUP BY 1
"""

MONTHLY_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(checkin_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS DATE) AS month
  FROM checkins),
joined AS (SELECT user_id, min(month) AS joined_month FROM active GROUP BY 1),
listed AS (
  SELECT joined_month, CAST(unnest(generate_series(joined_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT DISTINCT joined_month FROM joined))
SELECT l.joined_month, CAST(date_diff('month', l.joined_month, l.month) AS INTEGER) AS months_later, count(a.user_id) AS active_users
FROM listed l LEFT JOIN (SELECT * FROM joined JOIN active USING (user_id)) a ON a.joined_month = l.joined_month AND a.month = l.month
GROUP BY 1, 2
"""

USER_TRAVEL_SQL = """
WITH timed AS (
  SELECT *, CAST(checkin_time AS TIMESTAMPTZ) AS seen FROM checkins
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
steps AS (
  SELECT user_id, seen, latitude AS y, longitude AS x, lag(seen) OVER w AS seen0, lag(latitude) OVER w AS y0, lag(longitude) OVER w AS x0
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY seen, location_id, latitude, longitude)),
moves AS (
  SELECT user_id, epoch_us(seen) - epoch_us(seen0) AS us,
         2 * 6371 * asin(sqrt(least(1, sin(radians(y - y0) / 2) ** 2 + cos(radians(y)) * cos(radians(y0)) * sin(radians(x - x0) / 2) ** 2))) AS km
  FROM steps WHERE seen0 IS NOT NULL)
SELECT user_id, coalesce(sum(km), 0) AS km, coalesce(max(km), 0) AS longest_km,
       count(*) FILTER (WHERE km > 1 AND km > 1000 * us / 3.6e9) AS too_fast
FROM (SELECT DISTINCT user_id FROM checkins) LEFT JOIN moves USING (user_id) GROUP BY 1
"""
