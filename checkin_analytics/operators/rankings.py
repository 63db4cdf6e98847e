"""Rankings of locations, users and hours of the day by number of check-ins.

Counting is a two-level hash aggregate (partial counts before the shuffle), so
a location holding a large share of all check-ins costs one row per map task
in the exchange, not one row per check-in. Full rankings are a global sort,
range-partitioned; top-k variants use Spark's bounded top-k operators
(``TakeOrderedAndProject`` and ``WindowGroupLimit``) and never sort everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from checkin_analytics.functions import has_key, hour_label, require_hour


def frequency(df: DataFrame, key: str, name: str = "freq") -> DataFrame:
    """Number of rows per value of ``key``; repeated rows each count, and a null key fails the query."""
    return df.where(has_key(key)).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def ranked(df: DataFrame, measure: str, key: str | Column) -> DataFrame:
    """Sort by ``measure`` descending, ties broken by ``key`` ascending."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.orderBy(F.desc(measure), key_col.asc())


def checkin_hour(checkins: DataFrame) -> Column:
    """Hour of day of a check-in: the written hour of time text, else the timestamp's hour.

    Text is read at characters 12-13 with no zone conversion and fails the
    query when unreadable. Timestamps without time zone give their stored hour.
    """
    dtype = checkins.schema["checkin_time"].dataType
    if isinstance(dtype, T.StringType):
        return require_hour("checkin_time")
    return F.hour("checkin_time")


def top_locations(checkins: DataFrame) -> DataFrame:
    """Every location with its number of check-ins, most first."""
    return ranked(frequency(checkins.select("location_id"), "location_id"), "freq", "location_id")


def top_users(checkins: DataFrame) -> DataFrame:
    """Every checking-in user with their number of check-ins, most first."""
    return ranked(frequency(checkins.select("user_id"), "user_id"), "freq", "user_id")


def hour_counts(checkins: DataFrame) -> DataFrame:
    """(hour_number, freq): check-ins per hour of day, all dates pooled."""
    hours = checkins.select(checkin_hour(checkins).alias("hour_number"))
    return frequency(hours, "hour_number")


def top_hours(checkins: DataFrame) -> DataFrame:
    """Hour slots ranked by check-ins: (hour label, freq), ties by hour number."""
    counts = hour_counts(checkins)
    return (
        counts.orderBy(F.desc("freq"), F.asc("hour_number"))
        .select(hour_label("hour_number").alias("hour"), "freq")
    )


def checkin_hours(checkins: DataFrame) -> DataFrame:
    """Every check-in row tagged with its hour of day and hour-slot label."""
    return checkins.select(
        "user_id", "location_id", "checkin_time", checkin_hour(checkins).alias("hour")
    ).withColumn("hour_label", hour_label("hour"))


def top_k(ranking: DataFrame, k: int, measure: str, key: str) -> DataFrame:
    """The first ``k`` rows of a ranking with their 1-based ``rank``.

    The whole input is counted; only the output is cut. Ties at the boundary
    go to the smaller key, so the result is unique.
    """
    order = [F.desc(measure), F.asc(key)]
    head = ranking.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


def top_k_locations(checkins: DataFrame, k: int = 10) -> DataFrame:
    counts = frequency(checkins.select("location_id"), "location_id")
    return top_k(counts, k, "freq", "location_id")


def top_k_users(checkins: DataFrame, k: int = 10) -> DataFrame:
    counts = frequency(checkins.select("user_id"), "user_id")
    return top_k(counts, k, "freq", "user_id")


def top_locations_by_visitors(checkins: DataFrame) -> DataFrame:
    """Every location with its number of distinct visitors, most first."""
    pairs = checkins.select("location_id", "user_id").distinct()
    visitors = pairs.groupBy("location_id").agg(F.count(F.lit(1)).alias("visitors"))
    return ranked(visitors, "visitors", "location_id")


def location_hour_number_counts(checkins: DataFrame) -> DataFrame:
    """(location_id, hour_number, freq) over all dates."""
    rows = checkins.select("location_id", checkin_hour(checkins).alias("hour_number"))
    return rows.groupBy("location_id", "hour_number").agg(F.count(F.lit(1)).alias("freq"))


def location_hour_counts(checkins: DataFrame) -> DataFrame:
    """Check-ins per (location, hour slot), all dates pooled."""
    counts = location_hour_number_counts(checkins)
    return counts.select("location_id", hour_label("hour_number").alias("hour"), "freq")


def peak_hour_per_location(checkins: DataFrame) -> DataFrame:
    """Busiest hour slot at every location; ties go to the smaller hour.

    A grouped maximum over (freq, -hour) rather than a window, so it is a
    partial aggregate and a very popular location is no hot spot.
    """
    counts = location_hour_number_counts(checkins)
    best = counts.groupBy("location_id").agg(
        F.max(F.struct(F.col("freq"), (-F.col("hour_number")).alias("neg_hour"))).alias("best")
    )
    return best.select(
        "location_id",
        hour_label(-F.col("best.neg_hour")).alias("hour"),
        F.col("best.freq").alias("freq"),
    )


def top_locations_per_hour(checkins: DataFrame, k: int = 10) -> DataFrame:
    """For each hour slot, its ``k`` most checked-in locations with their rank.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so each hour moves at most ``k`` rows per map task.
    """
    counts = location_hour_number_counts(checkins)
    order = Window.partitionBy("hour_number").orderBy(F.desc("freq"), F.asc("location_id"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(
        hour_label("hour_number").alias("hour"), "location_id", "freq", F.col("rank").cast("int")
    )


# Reference SQL (DuckDB dialect) over tables registered under their names; tests
# compare the queries above with it. The hour is characters 12-13 of the text.
_HOUR_SQL = "CAST(substr(checkin_time, 12, 2) AS INTEGER)"
_LABEL_SQL = "printf('[%02d:00, %02d:00)', {h}, {h} + 1)"

TOP_LOCATIONS_SQL = """
SELECT location_id, count(*) AS freq FROM checkins GROUP BY 1 ORDER BY 2 DESC, 1
"""

TOP_USERS_SQL = """
SELECT user_id, count(*) AS freq FROM checkins GROUP BY 1 ORDER BY 2 DESC, 1
"""

TOP_HOURS_SQL = f"""
SELECT {_LABEL_SQL.format(h='h')} AS hour, count(*) AS freq
FROM (SELECT {_HOUR_SQL} AS h FROM checkins) GROUP BY h ORDER BY 2 DESC, h
"""

TOP_K_LOCATIONS_SQL = """
SELECT location_id, freq, CAST(row_number() OVER (ORDER BY freq DESC, location_id) AS INTEGER) AS rank
FROM (SELECT location_id, count(*) AS freq FROM checkins GROUP BY 1)
ORDER BY freq DESC, location_id LIMIT 10
"""

TOP_K_USERS_SQL = """
SELECT user_id, freq, CAST(row_number() OVER (ORDER BY freq DESC, user_id) AS INTEGER) AS rank
FROM (SELECT user_id, count(*) AS freq FROM checkins GROUP BY 1)
ORDER BY freq DESC, user_id LIMIT 10
"""

TOP_LOCATIONS_BY_VISITORS_SQL = """
SELECT location_id, count(DISTINCT user_id) AS visitors FROM checkins GROUP BY 1 ORDER BY 2 DESC, 1
"""

CHECKIN_HOURS_SQL = f"""
SELECT user_id, location_id, checkin_time, h AS hour, {_LABEL_SQL.format(h='h')} AS hour_label
FROM (SELECT *, {_HOUR_SQL} AS h FROM checkins)
"""

LOCATION_HOUR_COUNTS_SQL = f"""
SELECT location_id, {_LABEL_SQL.format(h='h')} AS hour, count(*) AS freq
FROM (SELECT location_id, {_HOUR_SQL} AS h FROM checkins) GROUP BY location_id, h
"""

PEAK_HOUR_PER_LOCATION_SQL = f"""
SELECT location_id, {_LABEL_SQL.format(h='h')} AS hour, freq FROM (
  SELECT location_id, h, freq,
         row_number() OVER (PARTITION BY location_id ORDER BY freq DESC, h) AS r
  FROM (SELECT location_id, {_HOUR_SQL} AS h, count(*) AS freq FROM checkins GROUP BY 1, 2))
WHERE r = 1
"""

TOP_LOCATIONS_PER_HOUR_SQL = f"""
SELECT {_LABEL_SQL.format(h='h')} AS hour, location_id, freq, CAST(r AS INTEGER) AS rank FROM (
  SELECT h, location_id, freq,
         row_number() OVER (PARTITION BY h ORDER BY freq DESC, location_id) AS r
  FROM (SELECT {_HOUR_SQL} AS h, location_id, count(*) AS freq FROM checkins GROUP BY 1, 2))
WHERE r <= 10
"""
