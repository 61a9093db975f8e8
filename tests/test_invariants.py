"""Invariants on whole tables: rows add up between layers, quarantine complements Silver, approximations hold."""

import os

import pytest
from pyspark.sql import functions as F

from tripflow import entrypoints as E
from tripflow.operators.rules import valid_trips
from tripflow.plans import analyses as A
from tripflow.plans import gold as G
from tripflow.plans import profiles as P
from tripflow.plans.silver import quarantine_frame, rejects_by_rule


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_layers_add_up(spark, folder):
    src = E.sources(spark, folder)
    bronze = E.bronze_of(src)
    silver = E.silver_of(src)
    valid = valid_trips(bronze)
    quarantine = quarantine_frame(bronze)
    n_bronze, n_valid, n_quarantine = bronze.count(), valid.count(), quarantine.count()
    assert n_valid + n_quarantine == n_bronze
    assert quarantine.filter(F.size("failed_rules") == 0).count() == 0
    demand = G.demand_by_hour(silver).agg(F.sum("trips")).first()[0]
    assert demand == silver.count()
    rejects = {r.rule: r for r in rejects_by_rule(bronze).collect()}
    assert len(rejects) == 7
    assert sum(r.sole_failed_rows for r in rejects.values()) <= n_quarantine <= sum(r.failed_rows for r in rejects.values())


def test_results_do_not_depend_on_partitioning(spark, folder):
    src = E.sources(spark, folder)
    silver = E.silver_of(src)
    a = G.congestion_impact(silver).collect()
    b = G.congestion_impact(silver.repartition(7)).collect()
    assert a == b


def test_approximate_queries_hold_their_bounds(spark, folder):
    silver = E.silver_of(E.sources(spark, folder))
    exact = {(r[0], r[1]): r[2] for r in silver.groupBy("pickup_location_id", "dropoff_location_id").count().collect()}
    n = sum(exact.values())
    hits = {(r[0], r[1]): r[2] for r in A.approx_top_routes(silver).collect()}
    assert {k for k, c in exact.items() if c >= 0.002 * n} <= set(hits)
    assert all(exact[k] >= 0.001 * n and abs(v - exact[k]) <= 0.001 * n for k, v in hits.items())
    distinct = {r.congestion_era: r.distinct_routes for r in A.approx_distinct_routes_by_era(silver).collect()}
    true = {r[0]: r[1] for r in silver.groupBy("congestion_era").agg(F.count_distinct("pickup_location_id", "dropoff_location_id")).collect()}
    assert all(abs(distinct[e] - true[e]) <= 0.05 * true[e] for e in true)


def test_approximate_quantiles_rank_within_one_percent(spark, folder):
    silver = E.silver_of(E.sources(spark, folder))
    focus = silver.filter(F.col("pickup_borough") == "Manhattan")
    for r in A.approx_fare_quantiles_by_era(silver).collect():
        fares = sorted(x[0] for x in focus.filter(F.col("congestion_era") == r.congestion_era).select("fare_amount").collect())
        n = len(fares)
        for q, v in ((0.5, r.p50_fare), (0.9, r.p90_fare), (0.99, r.p99_fare)):
            lo = sum(1 for f in fares if f < v) + 1
            hi = sum(1 for f in fares if f <= v)
            assert min(abs(rank - q * n) for rank in (lo, hi)) <= 0.01 * n or lo <= q * n <= hi


def test_column_profile_counts(spark, folder):
    bronze = E.bronze_of(E.sources(spark, folder))
    prof = {r.column_name: r for r in P.column_profile(bronze).collect()}
    assert list(prof) == bronze.columns
    for c in ("fare_amount", "pickup_borough" if "pickup_borough" in bronze.columns else "_source_file"):
        want = bronze.agg(F.count(c), F.count_distinct(c)).first()
        assert (prof[c].non_null, prof[c].distinct_values) == (want[0], want[1])


def test_gold_from_cube_equals_gold_from_silver(spark, folder):
    silver = E.silver_of(E.sources(spark, folder))
    direct = G.gold_frames(silver)
    from_cube = G.gold_frames_from_cube(G.gold_cube(silver))
    for name in G.GOLD_TABLES:
        assert direct[name].collect() == from_cube[name].collect(), name


def test_results_do_not_depend_on_session_time_zone(spark, folder):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/New_York", "Pacific/Chatham"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            silver = E.silver_of(E.sources(spark, folder))
            results.append(
                (
                    A.demand_by_weekday_hour(silver).collect(),
                    A.duration_quantiles_by_era(silver).collect(),
                    A.monthly_congestion_impact(silver).collect(),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
