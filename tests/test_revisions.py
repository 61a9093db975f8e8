"""Comparisons of two loads, on a few made-up rows and on the sample tables."""

from datetime import datetime

import pytest

from tests.scenario import ROWS, VALID, ZONES, file_name, write_raw_folder
from tripflow import entrypoints as E
from tripflow.operators import aggregates
from tripflow.plans import revisions as V
from tripflow.plans.analyses import calendar_adjusted_change
from tripflow.plans.bronze import raw_folder_frames
from tripflow.plans.checks import refresh_report, scalar_checks
from tripflow.settings import Settings
from tripflow.sources.layers import Lakehouse
from tripflow.sources.raw import folder_listing

LOAD = "_source_file string, fare_amount double, riders double, _ingested_at string"


def test_only_trips_with_another_number_of_copies_are_listed(spark):
    before = [("a", 1.0, None, "x"), ("a", 2.0, 1.0, "x"), ("a", 0.0, 1.0, "x"), ("a", 5.0, 1.0, "x"), ("old", 9.0, 1.0, "x")]
    now = [("a", 1.0, None, "y"), ("a", 2.0, 1.0, "y"), ("a", 2.0, 1.0, "y"), ("a", -0.0, 1.0, "y"), ("a", 6.0, 1.0, "y"), ("new", 9.0, 1.0, "y")]
    found = V.republished_trips(spark.createDataFrame(before, LOAD), spark.createDataFrame(now, LOAD)).collect()
    assert sorted(map(tuple, found)) == [("added", 0, 1, "a", 6.0, 1.0), ("added", 1, 2, "a", 2.0, 1.0), ("withdrawn", 1, 0, "a", 5.0, 1.0)]


def test_more_trips_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 2)
    schema = "_source_file string, VendorID long, fare_amount double"
    before, now = ([("a", vendor, fare) for vendor in range(10)] for fare in (0.0, -0.0))
    found = V.republished_trips(spark.createDataFrame(before, schema), spark.createDataFrame([*now, ("a", 3, 1.5)], schema))
    assert [tuple(r) for r in found.collect()] == [("added", 0, 1, "a", 3, 1.5)]
    assert found.rdd.getNumPartitions() == 11  # 21 trips
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_more_corrected_trips_are_paired_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 2)
    schema = "_source_file string, VendorID long, tpep_pickup_datetime string, tpep_dropoff_datetime string, PULocationID long, DOLocationID long, total_amount double"
    before, now = ([("a", vendor, "8:00", "8:10", 1, 2, total) for vendor in range(10)] for total in (3.0, 4.0))
    found = V.corrected_trips(V.republished_trips(spark.createDataFrame(before, schema), spark.createDataFrame(now, schema)))
    assert sorted((r.VendorID, r.changed_columns, r.total_before, r.total_now) for r in found.collect()) == [(v, ["total_amount"], 3.0, 4.0) for v in range(10)]
    assert found.rdd.getNumPartitions() == 11  # 20 trips


def test_listed_trips_explain_the_change_of_each_files_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    drift = {r._source_file: r.row_change for r in E.file_count_drift(spark, folder).where("status = 'changed'").collect()}
    trips = E.republished_trips(spark, folder).groupBy("_source_file").agg({"copies_now": "sum", "copies_before": "sum"}).collect()
    change = {r._source_file: r["sum(copies_now)"] - r["sum(copies_before)"] for r in trips}
    assert drift and {f: n for f, n in change.items() if n} == drift


def test_days_without_trips_count_and_stray_dates_do_not(spark):
    rows = [(datetime(2024, 11, 4, 8), "Manhattan")] * 8 + [(datetime(2025, 2, 3, 8), "Manhattan")] * 12
    rows += [(datetime(2002, 12, 30, 8), "Manhattan"), (datetime(2024, 11, 4, 8), "Queens")]
    silver = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_borough string")
    bronze = spark.createDataFrame([(file_name("2024-11"),), (file_name("2025-02"),)], "_source_file string")
    found = {r.weekday: tuple(r)[1:] for r in calendar_adjusted_change(silver, bronze).collect()}
    assert len(found) == 8
    assert found["Monday"] == (4, 4, 8, 12, 2.0, 3.0, 50.0)  # November 2024 and February 2025 have four Mondays each
    assert found["Friday"] == (5, 4, 0, 0, 0.0, 0.0, None)
    assert found["All"] == (30, 28, 8, 12, pytest.approx(2 / 7), pytest.approx(3 / 7), pytest.approx(50.0))


def test_figures_of_groups_that_one_side_lacks(spark):
    tables = {
        "gold_congestion_impact": ("congestion_era string, trips long", [("after", 5)], [("after", 7)]),
        "gold_demand_by_hour": ("pickup_hour long, congestion_era string, trips long", [(3, "after", 1)], [(3, "after", 1)]),
        "gold_revenue_by_borough": ("pickup_borough string, congestion_era string, trips long", [], [("Bronx", "after", 2)]),
        "gold_top_routes": ("pickup_zone string, dropoff_zone string, trips long", [("A", "B", 4)], []),
    }
    sides = [{name: spark.createDataFrame(t[side], t[0]) for name, t in tables.items()} for side in (1, 2)]
    assert sorted(tuple(r)[1:] for r in V.gold_revisions(*sides).collect()) == [
        ("3", "after", "trips", 1.0, 1.0, 0.0), ("A", "B", "trips", 4.0, None, None),
        ("Bronx", "after", "trips", None, 2.0, None), ("after", None, "trips", 5.0, 7.0, 2.0),
    ]


def test_refresh_in_place_and_blocked_refresh(spark, scratch):
    raw = write_raw_folder(scratch)
    zones = spark.createDataFrame([(*z, "Core Zone") for z in ZONES], "LocationID long, Borough string, Zone string, service_zone string")
    lake = Lakehouse(spark, f"{scratch}/lake")

    def refresh(max_removed_share: float) -> dict:
        settings = Settings(max_removed_share=max_removed_share, max_unmatched_share=1.0)
        frames = raw_folder_frames(spark, raw, settings.raw_pattern)
        return {r.table_name: tuple(r)[1:] for r in refresh_report(lake, frames, zones, folder_listing(spark, raw), settings).collect()}

    first = refresh(0.5)
    assert first["bronze"] == (0, ROWS, True, True) and first["silver"] == (0, VALID, True, True)
    again = refresh(0.5)
    assert all(before == after and replaced and good for before, after, replaced, good in again.values())
    blocked = refresh(0.1)  # a third of the rows is invalid
    assert blocked["silver"] == (VALID, VALID, True, False)
    assert blocked["gold_demand_by_hour"][2:] == (False, False)
    checks = [("rows", "SELECT COUNT(*) FROM silver", VALID), ("none", "SELECT 1 WHERE false", 1), ("open", "SELECT 3", None)]
    assert [tuple(r)[1:] for r in scalar_checks(lake, checks).collect()] == [(VALID, VALID, True), (None, 1.0, False), (3.0, None, None)]
