"""Plan shape: pruned scans, no Python UDFs or Cartesian products, bounded top-k."""

from __future__ import annotations

import os
import uuid

from checkin_analytics.operators.social import visitor_friends
from checkin_analytics.plans import catalog
from checkin_analytics.sources.tables import read_checkins, read_friendships, save_bucketed
from frames import checkins_df, friends_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_scan_reads_one_column(spark, data_dir):
    plan = _plan(catalog.top_locations(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<location_id:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_hour_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(catalog.top_locations_per_hour(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_global_top_k_does_not_sort_everything(spark, data_dir):
    plan = _plan(catalog.top_k_locations(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_colocation_has_no_cartesian_product(spark, data_dir):
    plan = _plan(catalog.colocated_friends(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan


def test_bucketed_tables_join_without_a_shuffle(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    checkins, friendships = read_checkins(spark, folder), read_friendships(spark, folder)
    run = uuid.uuid4().hex
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by_user = [save_bucketed(t, f"{name}_{run}", "user_id", 4) for name, t in (("checkins", checkins), ("friendships", friendships))]
        joined = visitor_friends(*by_user)
        assert "Exchange" not in _plan(joined)
        assert "Exchange" in _plan(visitor_friends(checkins, friendships))
        assert sorted(joined.collect()) == sorted(visitor_friends(checkins, friendships).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_visits_and_friends_are_shuffled_once_each(spark):
    checkins = checkins_df(spark, [(1, "2010-01-01T00:00:00Z", 5)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(visitor_friends(checkins, friends_df(spark, [(1, 2)])))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
