"""Physical plans: filters reach the scan, the lookup is broadcast, Silver needs no shuffle, no Python UDF."""

import os

from tripflow import entrypoints as E
from tripflow.plans import gold as G


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_plan_is_scan_filter_broadcast(spark, data_dir):
    silver = E.silver_of(E.sources(spark, os.path.join(data_dir, "sf0.01")))
    plan = _plan(silver)
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThan(fare_amount,0.0)" in _formatted(silver).replace(" ", "")


def test_scan_reads_only_needed_columns(spark, data_dir):
    silver = E.silver_of(E.sources(spark, os.path.join(data_dir, "sf0.01")))
    plan = _plan(G.demand_by_hour(silver))
    # neither the rate code nor the flag is needed for hourly demand
    assert "RatecodeID" not in plan and "store_and_fwd_flag" not in plan


def test_gold_aggregates_partially_before_the_shuffle(spark, data_dir):
    silver = E.silver_of(E.sources(spark, os.path.join(data_dir, "sf0.01")))
    plan = G.top_routes(silver)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_gold_cube_is_one_scan_and_one_aggregation(spark, data_dir):
    silver = E.silver_of(E.sources(spark, os.path.join(data_dir, "sf0.01")))
    cube = G.gold_cube(silver)
    formatted = _formatted(cube)
    assert formatted.count("yellow_trips_legacy.parquet") == 1 and formatted.count("yellow_trips.parquet") == 1
    plan = _plan(cube)
    assert "Expand" in plan and "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_gold_sums_take_amounts_once_per_trip(spark):
    columns = [f"{c} string" for c in G.CUBE_KEYS] + [f"{c} double" for c, _ in G.CUBE_MEASURES]
    plan = G.gold_cube(spark.createDataFrame([], ", ".join(columns)))._jdf.queryExecution().analyzed().toString()
    repeated, per_trip = plan.split("Expand", 1)
    assert "0.5" not in repeated and "0.5" in per_trip  # a half is what amounts are rounded by
