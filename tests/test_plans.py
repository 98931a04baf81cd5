"""Physical plan checks: no Python evaluation, no nested-loop joins, one scan for the suite."""

from __future__ import annotations

import pytest

from orderlake.plans import jobs

BATCH_JOBS = [
    "restaurant_ops_metrics", "eta_model_features", "eta_feature_mart", "daily_performance_mart",
    "status_filter", "driver_load", "restaurant_backlog", "trailing_rate", "left_enrich_join",
    "interval_join", "table_profile", "point_in_time_counts", "point_in_time_features",
    "order_current_status", "json_parse_flatten", "event_time_parse", "contract_filter",
    "quarantine_split", "keyed_json_encode", "check_suite", "quarantine_reason_daily",
    "message_replay_audit", "weighted_daily_rollup", "skipped_late_events", "staging_features",
    "approx_table_profile", "approx_distinct_orders_hourly", "latest_per_key", "keyed_upsert",
    "high_water_mark_filter", "restaurant_sla_daily", "composite_key_join",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation_and_no_nested_loop_join(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert operator not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_check_suite_scans_silver_once(spark, small_dir):
    plan = _plan(jobs.check_suite(spark, small_dir))
    assert plan.count("FileScan") == 1


def test_scans_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(jobs.driver_load(spark, small_dir))
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "ReadSchema: struct<order_id:string,driver_id:string,status:string>" in scan
    assert "PushedFilters: [In(status, [ACCEPTED,PICKED_UP])]" in scan


def test_interval_join_is_an_equi_join_on_key_and_hour(spark, small_dir):
    plan = _plan(jobs.interval_join(spark, small_dir))
    join = next(line for line in plan.split("\n") if "Join" in line and "Outer" in line)
    assert "HashJoin" in join or "SortMergeJoin" in join


def test_null_key_rows_spread_over_reducers_in_a_sort_merge_lookup(spark):
    from pyspark.sql import functions as F

    from orderlake.operators.joins import lookup

    # Made-up rows: nine in ten have no driver, as a lifecycle's CREATED rows do.
    left = spark.range(4000).select(
        F.col("id"), F.when(F.col("id") % 10 == 0, F.concat(F.lit("d"), (F.col("id") % 7).cast("string"))).alias("driver_id")
    )
    right = spark.createDataFrame([(f"d{i}", i) for i in range(7)], "driver_id string, load long")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup(left, right, ["driver_id"], ["load"])
        assert "SortMergeJoin" in _plan(joined)
        reducers = joined.filter(F.col("driver_id").isNull()).select(F.spark_partition_id().alias("p")).distinct().count()
        assert reducers > 1
        assert joined.count() == 4000 and joined.filter(F.col("load").isNotNull()).count() == 400
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
