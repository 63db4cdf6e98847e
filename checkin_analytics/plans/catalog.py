"""Every query of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder of Parquet tables named ``checkins``,
``friendships``, ``checkin_lines``, ``friendship_lines`` and ``events``. Each
function reads only the tables it needs and returns a lazy DataFrame; the
graph queries run their iterative search (Spark jobs, checkpointed in the
session's ``spark.checkpoint.dir``) before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checkin_analytics.operators import approx, bridges, circles, communities, cores, meetings, movement, places, quality, rankings, reach, social, suggestions
from checkin_analytics.plans import jobs
from checkin_analytics.runtime import scratch_path
from checkin_analytics.sources import lines as raw_lines
from checkin_analytics.sources import reports
from checkin_analytics.sources.events import (
    checkins_from_events,
    friendships_from_events,
    one_way_friendships_from_events,
)
from checkin_analytics.sources.tables import (
    read_checkin_lines,
    read_checkins,
    read_events,
    read_friendship_lines,
    read_friendships,
)


def _both(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_checkins(spark, tables_dir), read_friendships(spark, tables_dir)


# Rankings -------------------------------------------------------------------


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_locations(read_checkins(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_users(read_checkins(spark, tables_dir))


def top_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_hours(read_checkins(spark, tables_dir))


def top_k_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_k_locations(read_checkins(spark, tables_dir), 10)


def top_k_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_k_users(read_checkins(spark, tables_dir), 10)


def top_locations_by_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_locations_by_visitors(read_checkins(spark, tables_dir))


def checkin_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.checkin_hours(read_checkins(spark, tables_dir))


def location_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.location_hour_counts(read_checkins(spark, tables_dir))


def peak_hour_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.peak_hour_per_location(read_checkins(spark, tables_dir))


def top_locations_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_locations_per_hour(read_checkins(spark, tables_dir), 10)


# Visits and friendships --------------------------------------------------------


def distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.distinct_visits(read_checkins(spark, tables_dir))


def location_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.location_visitors(read_checkins(spark, tables_dir))


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.friend_lists(read_friendships(spark, tables_dir))


def undirected_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.undirected_friendships(read_friendships(spark, tables_dir))


def unreciprocated_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.unreciprocated_friendships(read_friendships(spark, tables_dir))


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.friend_counts(read_friendships(spark, tables_dir))


def visitor_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.visitor_friends(*_both(spark, tables_dir))


def colocated_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.colocated_friends(*_both(spark, tables_dir))


def friend_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.friend_overlap(*_both(spark, tables_dir))


def shared_locations_per_friend_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.shared_locations_per_friend_pair(*_both(spark, tables_dir))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.user_profile(*_both(spark, tables_dir))


def duplicate_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_checkins(read_checkins(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.friend_suggestions(read_friendships(spark, tables_dir))


def location_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggestions.location_suggestions(*_both(spark, tables_dir))


def location_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.location_moves(read_checkins(spark, tables_dir))


def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.monthly_retention(read_checkins(spark, tables_dir))


def user_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.user_travel(read_checkins(spark, tables_dir))


def friend_led_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.friend_led_visits(*_both(spark, tables_dir))


def friend_meetups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return meetings.friend_meetups(*_both(spark, tables_dir))


def duplicate_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.duplicate_places(read_checkins(spark, tables_dir))


# Communities and reach ---------------------------------------------------------


def community_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.community_members(*_both(spark, tables_dir))


def community_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.community_sizes(*_both(spark, tables_dir))


def largest_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.largest_communities(*_both(spark, tables_dir))


def community_bridges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bridges.community_bridges(*_both(spark, tables_dir))


def friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return circles.friend_circles(read_friendships(spark, tables_dir))


def community_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cores.community_cores(*_both(spark, tables_dir))


def largest_community_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.largest_community_members(*_both(spark, tables_dir))


def community_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.community_size_histogram(*_both(spark, tables_dir))


def location_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.location_profile(*_both(spark, tables_dir))


def friend_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return communities.friend_graph_components(read_friendships(spark, tables_dir))


def visitor_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach.visitor_reach(*_both(spark, tables_dir))


def largest_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach.largest_reach(*_both(spark, tables_dir))


def largest_reach_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach.largest_reach_members(*_both(spark, tables_dir))


def direction_sensitive_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reach.direction_sensitive_locations(*_both(spark, tables_dir))


# Raw lines ---------------------------------------------------------------------


def parse_checkin_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.parse_checkin_lines(read_checkin_lines(spark, tables_dir))


def parse_friendship_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.parse_friendship_lines(read_friendship_lines(spark, tables_dir))


def checkin_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.checkin_line_rejects(read_checkin_lines(spark, tables_dir))


def friendship_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.friendship_line_rejects(read_friendship_lines(spark, tables_dir))


# Reports -----------------------------------------------------------------------


def location_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.location_report(rankings.top_locations(read_checkins(spark, tables_dir)))


def user_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_report(rankings.top_users(read_checkins(spark, tables_dir)))


def hour_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_report(rankings.hour_counts(read_checkins(spark, tables_dir)))


def community_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranking = communities.largest_communities(*_both(spark, tables_dir))
    return reports.community_report(ranking)


def reach_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranking = reach.largest_reach(*_both(spark, tables_dir))
    return reports.community_report(ranking)


def export_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports from raw lines, written to a new folder in the shared checkpoint folder."""
    checkin_lines, friendship_lines = read_checkin_lines(spark, tables_dir), read_friendship_lines(spark, tables_dir)
    return jobs.run_export(checkin_lines, friendship_lines, scratch_path(spark, "export"))


# Approximate answers -----------------------------------------------------------


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_locations(read_checkins(spark, tables_dir), 10)


def approx_shared_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_shared_visitors(read_checkins(spark, tables_dir))


def approx_visitors_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_visitors_per_location(read_checkins(spark, tables_dir))


def approx_checkins_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_checkins_per_user_quantiles(read_checkins(spark, tables_dir))


# The same jobs on stand-in data built from the shared event log -----------------


def events_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_locations(checkins_from_events(read_events(spark, tables_dir)))


def events_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_users(checkins_from_events(read_events(spark, tables_dir)))


def events_top_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_hours(checkins_from_events(read_events(spark, tables_dir)))


def events_largest_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_events(spark, tables_dir)
    return communities.largest_communities(
        checkins_from_events(events), friendships_from_events(events)
    )


def events_largest_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_events(spark, tables_dir)
    return reach.largest_reach(
        checkins_from_events(events), one_way_friendships_from_events(events)
    )


# Reference SQL (DuckDB dialect) for the queries composed above -----------------

_EVENT_CHECKINS_SQL = """
checkins AS (
  SELECT user_id, ts AS checkin_time,
         CAST(json_extract_string(props, '$.k') AS BIGINT) AS location_id
  FROM events)
"""

_EVENT_FRIENDS_SQL = """
one_way AS (
  SELECT DISTINCT a.user_id, b.user_id AS friend_id
  FROM events a JOIN events b ON b.event_id = a.event_id + 1
  WHERE a.event_type = 'signup' AND b.event_type = 'purchase' AND a.user_id <> b.user_id),
friendships AS (
  SELECT user_id, friend_id FROM one_way UNION SELECT friend_id, user_id FROM one_way)
"""


def _with_events(sql: str, friends: bool = False) -> str:
    """Prefix a query over ``checkins`` (and ``friendships``) with the event-log rule."""
    ctes = _EVENT_CHECKINS_SQL + ("," + _EVENT_FRIENDS_SQL if friends else "")
    body = sql.strip()
    if body.upper().startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + ctes + "," + body[len("WITH RECURSIVE"):]
    return "WITH " + ctes + body


EVENTS_TOP_LOCATIONS_SQL = _with_events(rankings.TOP_LOCATIONS_SQL)

EVENTS_TOP_USERS_SQL = _with_events(rankings.TOP_USERS_SQL)

EVENTS_TOP_HOURS_SQL = _with_events("""
SELECT printf('[%02d:00, %02d:00)', h, h + 1) AS hour, count(*) AS freq
FROM (SELECT hour(checkin_time) AS h FROM checkins) GROUP BY h ORDER BY 2 DESC, h
""")

EVENTS_LARGEST_COMMUNITIES_SQL = _with_events(communities.LARGEST_COMMUNITIES_SQL, friends=True)

EVENTS_LARGEST_REACH_SQL = _with_events(
    reach.LARGEST_REACH_SQL.replace("FROM friendships WHERE", "FROM one_way WHERE"), friends=True
)

COMMUNITY_REPORT_TEXT_SQL = communities.COMMUNITY_SQL_PREFIX + f"""
, ranking AS (SELECT location_id, max(community_size) AS freq FROM sizes GROUP BY 1)
SELECT 1 AS line_no, '{reports.COMMUNITY_TITLE.replace("'", "''")}' AS line
UNION ALL SELECT 2, '{reports.COMMUNITY_HEADER}'
UNION ALL SELECT 2 + row_number() OVER (ORDER BY freq DESC, location_id), location_id || ', ' || freq
FROM ranking
"""

REACH_REPORT_TEXT_SQL = reach.REACH_SQL_PREFIX + f"""
, ranking AS (SELECT location_id, max(reach_size) AS freq FROM per_visit GROUP BY 1)
SELECT 1 AS line_no, '{reports.COMMUNITY_TITLE.replace("'", "''")}' AS line
UNION ALL SELECT 2, '{reports.COMMUNITY_HEADER}'
UNION ALL SELECT 2 + row_number() OVER (ORDER BY freq DESC, location_id), location_id || ', ' || freq
FROM ranking
"""

DIRECTION_SENSITIVE_LOCATIONS_SQL = f"""
SELECT u.location_id, u.largest_community_size, d.largest_community_size AS largest_reach_size
FROM ({communities.LARGEST_COMMUNITIES_SQL}) u JOIN ({reach.LARGEST_REACH_SQL}) d USING (location_id)
WHERE d.largest_community_size < u.largest_community_size
"""

EXPORT_REPORTS_SQL = f"""
WITH RECURSIVE
checkins AS ({raw_lines.GOOD_CHECKIN_LINES_SQL}),
friendships AS (SELECT * FROM ({raw_lines.PARSE_FRIENDSHIP_LINES_SQL}) WHERE user_id IS NOT NULL AND friend_id IS NOT NULL),
{communities.COMMUNITY_SQL_PREFIX.strip().removeprefix("WITH RECURSIVE")},
hours AS (SELECT CAST(substr(checkin_time, 12, 2) AS INTEGER) AS h, count(*) AS freq FROM checkins GROUP BY 1),
ranked AS (
  SELECT 'location' AS report, location_id AS ties, CAST(location_id AS VARCHAR) AS key, count(*) AS measure FROM checkins GROUP BY 2
  UNION ALL SELECT 'user', user_id, CAST(user_id AS VARCHAR), count(*) FROM checkins GROUP BY 2
  UNION ALL SELECT 'hour', h, printf('[%02d:00, %02d:00)', h, h + 1), freq FROM hours
  UNION ALL SELECT 'community', location_id, CAST(location_id AS VARCHAR), max(community_size) FROM sizes GROUP BY 2)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY measure DESC, ties) AS position, key, measure FROM ranked
"""
