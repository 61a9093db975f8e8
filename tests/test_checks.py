"""A failing case for every check, the exact limits, and the rule boundaries, on made-up rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tripflow.operators.quality import bronze_checks, gold_checks, silver_checks, silver_rule_checks
from tripflow.plans import gold as G
from tripflow.plans.bronze import bronze_frame
from tripflow.plans.silver import silver_frame

RAW = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, PULocationID long, DOLocationID long, payment_type long, fare_amount double, "
    "tip_amount double, tolls_amount double, total_amount double, congestion_surcharge double, source_file string"
)
T0 = datetime(2025, 1, 10, 8, 0)


def _trip(**over):
    row = dict(
        VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + timedelta(minutes=15), passenger_count=1.0,
        trip_distance=2.0, PULocationID=1, DOLocationID=1, payment_type=1, fare_amount=15.0, tip_amount=3.0,
        tolls_amount=0.0, total_amount=20.0, congestion_surcharge=2.5, source_file="yellow_tripdata_2025-01.parquet",
    )
    row.update(over)
    return tuple(row[c.split()[0]] for c in RAW.split(", "))


@pytest.fixture()
def zones(spark):
    # made-up lookup; id 2 is listed twice
    return spark.createDataFrame(
        [(1, "Manhattan", "A", "Core Zone"), (2, "Queens", "B", "Airports"), (2, "Queens", "B", "Airports")],
        "LocationID long, Borough string, Zone string, service_zone string",
    )


def _silver(spark, zones, rows):
    return silver_frame(bronze_frame([spark.createDataFrame(rows, RAW)], ingested_at="2025-02-01 00:00:00"), zones)


def _listing(spark, names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def test_rule_boundaries(spark, zones):
    cases = {
        "dist0": _trip(trip_distance=0.0), "dist001": _trip(trip_distance=0.01), "dist9999": _trip(trip_distance=99.99),
        "dist100": _trip(trip_distance=100.0), "pNull": _trip(passenger_count=None), "p0": _trip(passenger_count=0.0),
        "p1": _trip(passenger_count=1.0), "p6": _trip(passenger_count=6.0), "p7": _trip(passenger_count=7.0),
        "total0": _trip(total_amount=0.0), "tipNull": _trip(tip_amount=None),
        "m1": _trip(tpep_pickup_datetime=datetime(2025, 1, 10, 8, 0, 59), tpep_dropoff_datetime=datetime(2025, 1, 10, 8, 1, 1)),
        "m0": _trip(tpep_pickup_datetime=datetime(2025, 1, 10, 8, 0, 1), tpep_dropoff_datetime=datetime(2025, 1, 10, 8, 0, 59)),
        "m1440": _trip(tpep_dropoff_datetime=datetime(2025, 1, 11, 8, 0, 59)),
        "m1441": _trip(tpep_pickup_datetime=datetime(2025, 1, 10, 8, 0, 59), tpep_dropoff_datetime=datetime(2025, 1, 11, 8, 1, 0)),
    }
    kept = {}
    for name, row in cases.items():
        kept[name] = _silver(spark, zones, [row]).count()
    assert kept == {
        "dist0": 0, "dist001": 1, "dist9999": 1, "dist100": 0, "pNull": 0, "p0": 0, "p1": 1, "p6": 1, "p7": 0,
        "total0": 0, "tipNull": 1, "m1": 1, "m0": 0, "m1440": 1, "m1441": 0,
    }


def test_null_tip_is_left_out_of_the_mean_and_repeated_ids_multiply(spark, zones):
    silver = _silver(spark, zones, [_trip(tip_amount=None), _trip(tip_amount=4.0), _trip(PULocationID=2)])
    assert silver.count() == 4  # the trip from id 2 matches two lookup rows
    g1 = {r.congestion_era: r for r in G.congestion_impact(silver).collect()}
    assert g1["after"].trips == 2 and g1["after"].avg_tip == 4.0


def test_bronze_checks_fail_on_empty_and_missing_fee(spark):
    empty = spark.createDataFrame([], "VendorID long, _source_file string")
    r = {c.check_name: c for c in bronze_checks(empty, _listing(spark, ["yellow_tripdata_2025-01.parquet"]))}
    assert not r["bronze_not_empty"].passed and r["bronze_not_empty"].blocks
    assert not r["bronze_schema_evolved"].passed and not r["bronze_schema_evolved"].blocks
    r = {c.check_name: c for c in bronze_checks(empty, _listing(spark, ["archive/yellow_tripdata_2025-01.parquet", "Yellow_tripdata_2025-01.parquet"]))}
    assert r["bronze_schema_evolved"].passed


@pytest.mark.parametrize(
    "column,value,check",
    [
        ("trip_duration_min", 0, "silver_valid_durations"),
        ("trip_distance", 100.0, "silver_values_in_range"),
        ("pickup_hour", None, "silver_no_null_keys"),
        ("fare_amount", -1.0, "silver_no_negative_fares"),
    ],
)
def test_each_rule_check_blocks_on_a_planted_row(spark, zones, column, value, check):
    silver = _silver(spark, zones, [_trip(), _trip()])
    bad = silver.limit(1).withColumn(column, F.lit(value).cast(dict(silver.dtypes)[column]))
    results = {c.check_name: c for c in silver_rule_checks(silver.unionByName(bad))}
    assert not results[check].passed and results[check].blocks and results[check].metrics["bad_rows"] == 1
    assert all(c.passed for n, c in results.items() if n != check)


def test_limits_are_inclusive(spark, zones):
    rows = [_trip() for _ in range(99)] + [_trip(PULocationID=7)]
    silver = _silver(spark, zones, rows)
    r = {c.check_name: c for c in silver_checks(silver, bronze_rows=int(100 / 0.7), max_removed_share=0.30)}
    assert r["silver_zones_resolved"].metrics["unmatched_share"] == 0.01 and r["silver_zones_resolved"].passed
    r = {c.check_name: c for c in silver_checks(silver.limit(70), bronze_rows=100, max_removed_share=0.30)}
    assert r["silver_reconciles_with_bronze"].metrics["removed_share"] == 0.3
    assert r["silver_reconciles_with_bronze"].passed
    r = {c.check_name: c for c in silver_checks(silver.limit(69), bronze_rows=100, max_removed_share=0.30)}
    assert not r["silver_reconciles_with_bronze"].passed
    r = {c.check_name: c for c in silver_checks(silver.limit(0), bronze_rows=0)}
    assert r["silver_reconciles_with_bronze"].passed and r["silver_zones_resolved"].metrics["unmatched_share"] == 0.0


def test_gold_checks_fail_without_blocking(spark, zones):
    silver = _silver(spark, zones, [_trip(), _trip(tpep_pickup_datetime=datetime(2024, 12, 1, 9, 0), tpep_dropoff_datetime=datetime(2024, 12, 1, 9, 20))])
    demand, impact = G.demand_by_hour(silver), G.congestion_impact(silver)
    r = {c.check_name: c for c in gold_checks(demand, impact, silver.count())}
    assert all(c.passed for c in r.values())
    r = {c.check_name: c for c in gold_checks(demand.limit(1), impact.limit(1), silver.count())}
    assert not r["gold_demand_reconciles_with_silver"].passed and not r["gold_demand_reconciles_with_silver"].blocks
    assert not r["gold_congestion_impact_has_both_eras"].passed and r["gold_congestion_impact_has_both_eras"].metrics == {"eras": 1}
    r = {c.check_name: c for c in gold_checks(demand.limit(0), impact, 0)}
    assert r["gold_demand_reconciles_with_silver"].metrics == {"gold_trips": 0, "silver_rows": 0}


def test_top_routes_ties_do_not_depend_on_partitioning(spark, zones):
    silver = _silver(spark, zones, [_trip(DOLocationID=1), _trip(DOLocationID=2), _trip(PULocationID=2, DOLocationID=1)])
    a = G.top_routes(silver, 2).collect()
    b = G.top_routes(silver.repartition(3), 2).collect()
    # A->B and B->A each count twice (id 2 is listed twice), A->A once; the tie breaks by pickup zone
    assert a == b and [(r.pickup_zone, r.dropoff_zone, r.trips) for r in a] == [("A", "B", 2), ("B", "A", 2)]


def test_scalar_and_violation_count(spark, zones):
    from tripflow.operators.quality import scalar, violation_count

    silver = _silver(spark, zones, [_trip(), _trip(fare_amount=30.0, total_amount=35.0)])
    assert scalar(spark, "SELECT MAX(fare_amount) FROM {t}", t=silver) == 30.0
    assert scalar(spark, "SELECT fare_amount FROM {t} WHERE fare_amount > 100", t=silver) is None
    assert violation_count(silver, "fare_amount > 20 OR tip_amount IS NULL") == (2, 1)
