"""Property tests on generated trips: Silver never violates its rules and Gold adds up, for any rows."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.operators.quality import silver_rule_checks
from tripflow.plans import gold as G
from tripflow.plans.bronze import bronze_frame
from tripflow.plans.silver import silver_frame

SCHEMA = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, PULocationID long, DOLocationID long, payment_type long, fare_amount double, "
    "tip_amount double, tolls_amount double, total_amount double, congestion_surcharge double, "
    "cbd_congestion_fee double, source_file string"
)

money = st.one_of(st.none(), st.integers(-5000, 20000).map(lambda c: c / 100))
trip = st.tuples(
    st.integers(1, 2),
    st.datetimes(min_value=datetime(2024, 12, 30), max_value=datetime(2025, 1, 2)),
    st.integers(-120, 3000),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 6.0, 7.0])),
    st.one_of(st.none(), st.integers(0, 12000).map(lambda c: c / 100)),
    st.integers(0, 5),
    st.integers(0, 5),
    money,
    money,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=40))
def test_silver_rules_and_gold_totals_hold(spark, rows):
    # made-up trips covering invalid values, NULLs and both sides of the fee start
    data = [
        (v, p, p + timedelta(seconds=s * 7), pc, d, pu, do, 1, fare, 1.0, 0.0, total, 2.5, 0.75, "yellow_tripdata_2025-01.parquet")
        for v, p, s, pc, d, pu, do, fare, total in rows
    ]
    raw = spark.createDataFrame(data, SCHEMA)
    zones = spark.createDataFrame([(1, "Manhattan", "A", "Core Zone"), (2, "Queens", "B", "Airports"), (2, "Queens", "B", "Airports")], "LocationID long, Borough string, Zone string, service_zone string")
    silver = silver_frame(bronze_frame([raw], ingested_at="2025-02-01 00:00:00"), zones)
    assert all(r.passed for r in silver_rule_checks(silver))
    n = silver.count()
    demand = G.demand_by_hour(silver).agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]
    assert demand == n
    assert G.congestion_impact(silver).collect() == G.congestion_impact(silver.repartition(3)).collect()
