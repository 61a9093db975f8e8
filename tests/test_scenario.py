"""Bronze, Silver, Gold, the checks and the gate on small made-up files on disk."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.scenario import ROWS, VALID, file_name, write_raw_folder
from tripflow.plans import checks as C
from tripflow.plans import gold as G
from tripflow.plans import reports as R
from tripflow.plans.bronze import ingest_bronze, raw_folder_frames
from tripflow.plans.silver import build_silver
from tripflow.settings import Settings
from tripflow.sources.layers import Lakehouse
from tripflow.sources.raw import folder_listing
from tripflow.sources.zones import read_zone_csv

SETTINGS = Settings(max_removed_share=0.6)
GOLD_ROWS = {"gold_congestion_impact": 2, "gold_demand_by_hour": 4, "gold_revenue_by_borough": 4, "gold_top_routes": 3}


@pytest.fixture()
def built(spark, scratch):
    raw = write_raw_folder(scratch)
    lake = Lakehouse(spark, os.path.join(scratch, "lakehouse"))
    frames = raw_folder_frames(spark, raw, SETTINGS.raw_pattern)
    zones = read_zone_csv(spark, os.path.join(raw, "taxi_zone_lookup.csv"))
    return raw, lake, frames, zones


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_bronze_keeps_every_row_and_evolves(spark, built):
    raw, lake, frames, zones = built
    assert ingest_bronze(lake, frames, ingested_at="2025-02-01 00:00:00") == ROWS
    bronze = lake.read("bronze")
    assert bronze.columns[-3:] == ["cbd_congestion_fee", "_ingested_at", "_source_file"]
    assert len(bronze.columns) == 16
    fee = {r[0]: sorted(r[1]) for r in bronze.groupBy("_source_file").agg(F.collect_set("cbd_congestion_fee")).collect()}
    assert fee == {file_name("2024-11"): [], file_name("2025-02"): [0.0, 0.75]}
    assert bronze.filter(F.col("cbd_congestion_fee").isNull()).count() == 5
    # a rerun replaces, it does not append
    ingest_bronze(lake, frames)
    assert lake.count("bronze") == ROWS


def test_bronze_needs_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError):
        raw_folder_frames(spark, os.path.join(scratch, "empty"), "yellow_tripdata_*.parquet")


def test_silver_and_gold_values(spark, built):
    raw, lake, frames, zones = built
    ingest_bronze(lake, frames)
    assert build_silver(lake, zones, SETTINGS) == VALID
    silver = lake.read("silver")
    assert len(silver.columns) == 24
    derived = silver.select("pickup_datetime", "trip_duration_min", "pickup_hour", "pickup_day_of_week", "pickup_month", "congestion_era", "cbd_congestion_fee", "pickup_zone", "dropoff_borough")
    nov, feb = datetime(2024, 11, 1), datetime(2025, 2, 1)
    twice = (datetime(2025, 2, 12, 7, 5), 10, 7, "Wednesday", feb, "after", 0.75, "Old Mill", "Manhattan")
    assert _rows(derived.orderBy("pickup_datetime")) == [
        (datetime(2024, 11, 4, 7, 10, 30), 21, 7, "Monday", nov, "before", 0.0, "Harbour", "Manhattan"),
        (datetime(2024, 11, 4, 7, 45), 7, 7, "Monday", nov, "before", 0.0, "Harbour", "Manhattan"),
        (datetime(2024, 11, 9, 23, 58), 22, 23, "Saturday", nov, "before", 0.0, "Airfield", "Bronx"),
        twice,
        twice,
        (datetime(2025, 2, 12, 7, 20), 20, 7, "Wednesday", feb, "after", 0.75, "Harbour", "Manhattan"),
        (datetime(2025, 2, 14, 12, 0), 30, 12, "Friday", feb, "after", 0.0, "Ridge", None),
        (datetime(2025, 2, 14, 12, 10), 15, 12, "Friday", feb, "after", 0.75, None, "Manhattan"),
    ]
    assert G.build_gold(lake, SETTINGS) == GOLD_ROWS
    assert _rows(G.read_gold(lake, "gold_congestion_impact")) == [
        ("after", 3, 10.67, 1.0, 1.83, 13.3, 0.75),
        ("before", 2, 13.38, 1.0, 2.1, 14.0, 0.0),
    ]
    assert _rows(G.read_gold(lake, "gold_demand_by_hour")) == [
        (7, "after", 3, 10.67), (7, "before", 2, 13.38), (12, "after", 2, 18.5), (23, "before", 1, 36.0),
    ]
    assert _rows(G.read_gold(lake, "gold_revenue_by_borough")) == [
        ("Manhattan", "after", 3, 49.25, 16.42),
        ("Queens", "before", 1, 47.5, 47.5),
        ("Manhattan", "before", 2, 35.25, 17.63),
        ("Bronx", "after", 1, 33.0, 33.0),
    ]
    assert _rows(G.read_gold(lake, "gold_top_routes")) == [
        ("Harbour", "Old Mill", 3, 13.58), ("Old Mill", "Harbour", 2, 9.0), ("Airfield", "Ridge", 1, 36.0),
    ]
    change = {r.metric: r.pct_change for r in R.era_change(G.read_gold(lake, "gold_congestion_impact")).collect()}
    assert change == {"trips": 50.0, "avg_fare": -20.3, "avg_duration_min": -5.0}


def test_full_gated_run(spark, built):
    raw, lake, frames, zones = built
    outcome = C.gated_refresh(lake, frames, zones, folder_listing(spark, raw), SETTINGS)
    assert outcome.succeeded
    results = {r.check_name: r for r, _ in outcome.results}
    assert len(results) == 10
    assert [n for n, r in results.items() if not r.passed] == ["silver_zones_resolved"]
    assert results["bronze_not_empty"].metrics == {"rows": ROWS, "source_files": 2}
    assert results["silver_reconciles_with_bronze"].metrics["removed_share"] == pytest.approx(4 / 12, abs=1e-4)
    assert results["silver_zones_resolved"].metrics == {"unmatched_pickup_zones": 1, "unmatched_share": 0.125}
    assert outcome.layer_rows == {"bronze": ROWS, "silver": VALID, "gold": 13}
    assert outcome.gold_rows == GOLD_ROWS
    rep = outcome.report(spark)
    assert rep.count() == 10 and "layer_rows" in rep.columns


def test_default_limit_blocks_silver(spark, built):
    raw, lake, frames, zones = built
    outcome = C.gated_refresh(lake, frames, zones, folder_listing(spark, raw), Settings())
    assert not outcome.succeeded and outcome.stopped_after == "silver"
    assert not lake.exists("gold/gold_congestion_impact")


def test_planted_bad_fare_stops_the_run_before_gold(spark, built, monkeypatch):
    raw, lake, frames, zones = built
    listing = folder_listing(spark, raw)
    assert C.gated_refresh(lake, frames, zones, listing, SETTINGS).succeeded
    earlier = {name: _rows(G.read_gold(lake, name)) for name in G.GOLD_TABLES}

    def with_a_bad_row(lake, zones, settings):
        build_silver(lake, zones, settings)
        lake.append("silver", lake.read("silver").limit(1).withColumn("fare_amount", F.lit(-1.0)))

    monkeypatch.setattr(C, "build_silver", with_a_bad_row)
    outcome = C.gated_refresh(lake, frames, zones, listing, SETTINGS)
    assert not outcome.succeeded and outcome.stopped_after == "silver" and outcome.gold_rows == {}
    failed = [r for r, _ in outcome.results if r.blocks]
    assert [(r.check_name, r.metrics) for r in failed] == [("silver_no_negative_fares", {"bad_rows": 1})]
    assert {name: _rows(G.read_gold(lake, name)) for name in G.GOLD_TABLES} == earlier
    monkeypatch.undo()
    assert C.gated_refresh(lake, frames, zones, listing, SETTINGS).succeeded
    assert {name: _rows(G.read_gold(lake, name)) for name in G.GOLD_TABLES} == earlier


def test_only_older_files(spark, scratch):
    raw = write_raw_folder(scratch, months=("2024-11",))
    lake = Lakehouse(spark, os.path.join(scratch, "lakehouse"))
    frames = raw_folder_frames(spark, raw, "yellow_tripdata_*.parquet")
    zones = read_zone_csv(spark, os.path.join(raw, "taxi_zone_lookup.csv"))
    outcome = C.gated_refresh(lake, frames, zones, folder_listing(spark, raw), SETTINGS)
    results = {r.check_name: r for r, _ in outcome.results}
    assert results["bronze_schema_evolved"].passed
    assert not results["gold_congestion_impact_has_both_eras"].passed
    assert {r.cbd_congestion_fee for r in lake.read("silver").collect()} == {0.0}
