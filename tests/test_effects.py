"""Estimates of the fee's effect on made-up trips and series, against brute force or planted values."""

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.scenario import file_name
from tripflow import entrypoints as E
from tripflow.operators.rules import passes, silver_rules, standardise, valid_trips
from tripflow.plans import attribution as AT
from tripflow.plans import effects as EF
from tripflow.plans import revisions as V
from tripflow.plans import summaries as SM
from tripflow.plans.occupancy import trips_under_way
from tripflow.sources.layers import Lakehouse


def test_trips_under_way_equal_a_count_per_second(spark):
    day, pick = datetime(2025, 1, 6, 8), np.random.default_rng(2)
    trips = [(day + timedelta(seconds=int(s)), day + timedelta(seconds=int(s + n))) for s, n in zip(pick.integers(0, 20000, 80), pick.integers(60, 9000, 80))]
    trips += [trips[0], (datetime(2002, 12, 31, 23), datetime(2003, 1, 1, 2)), (datetime(2024, 1, 1, 5, 30), datetime(2024, 1, 1, 6))]
    level, first = {}, datetime(2000, 1, 1)
    for start, end in trips:
        for s in range(int((start - first).total_seconds()), int((end - first).total_seconds())):
            level[s] = level.get(s, 0) + 1
    want = {}
    for s, n in sorted(level.items()):
        peak, at, total = want.get(s // 3600, (0, 0, 0))
        want[s // 3600] = (n, s, total + n) if n > peak else (peak, at, total + n)
    want = {first + timedelta(hours=h): (peak, first + timedelta(seconds=at), pytest.approx(total / 3600)) for h, (peak, at, total) in want.items()}
    df = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert {r.hour: tuple(r)[1:] for r in trips_under_way(df).collect()} == want
    assert trips_under_way(df.limit(0)).count() == 0


def test_mean_under_way_adds_up_to_all_trip_time(spark, data_dir):
    trips = standardise(valid_trips(E.bronze_of(E.sources(spark, f"{data_dir}/odd"))), "2025-01-01")
    hours = trips.agg(F.sum(F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")) / 3600).first()[0]
    assert trips_under_way(trips).agg(F.sum("mean_trips")).first()[0] == pytest.approx(hours)


def test_corrections_pair_up_in_order(spark):
    t = datetime(2025, 1, 6, 8)
    columns = "change string, copies_before int, copies_now int, VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    columns += ", fare_amount double, PULocationID long, DOLocationID long, total_amount double, _source_file string"
    rows = [
        ("withdrawn", 3, 1, 1, t, t, 5.0, 7, 8, 9.0, "a"),  # two copies went
        ("added", 0, 1, 1, t, t, 6.0, 7, 8, 9.0, "a"), ("added", 0, 1, 1, t, t, None, 7, 8, 12.0, "a"), ("added", 0, 1, 1, t, t, 5.0, 7, 8, 13.0, "a"),
        ("withdrawn", 1, 0, 1, t, t, 5.0, 7, 9, 9.0, "a"), ("added", 0, 1, 1, t, t, 5.0, 7, 9, 9.5, "b"),  # another file
    ]
    found = V.corrected_trips(spark.createDataFrame(rows, columns)).select("changed_columns", "total_before", "total_now").collect()
    assert sorted(map(tuple, found)) == [(["fare_amount"], 9.0, 9.0), (["fare_amount", "total_amount"], 9.0, 12.0)]


def test_a_load_corrects_nothing_in_itself(spark, data_dir):
    bronze = E.bronze_of(E.sources(spark, f"{data_dir}/sf0.001"))
    assert V.corrected_trips(V.republished_trips(bronze, bronze)).count() == 0


def test_rule_sensitivity_equals_one_filter_per_rule(spark, data_dir):
    src = E.sources(spark, f"{data_dir}/odd")
    got = {(r.omitted_rule, r.metric): (r.before, r.after) for r in AT.rule_sensitivity(E.bronze_of(src), src.zones()).collect()}
    assert len(got) == 24
    from tripflow.operators.enrich import enrich_zones

    for omitted in ["none", *(name for name, _ in silver_rules())]:
        rows = E.bronze_of(src)
        for name, rule in silver_rules():
            rows = rows if name == omitted else rows.where(passes(rule))
        kept = enrich_zones(standardise(rows, "2025-01-01 00:00:00"), src.zones()).where("pickup_borough = 'Manhattan'")
        want = {r[0]: r for r in kept.groupBy("congestion_era").agg(F.count("*"), F.avg("fare_amount"), F.avg("trip_duration_min")).collect()}
        for i, metric in enumerate(("trips", "avg_fare", "avg_duration_min"), start=1):
            assert got[omitted, metric] == pytest.approx((want["before"][i], want["after"][i])), (omitted, metric)
    nothing = AT.rule_sensitivity(E.bronze_of(src).limit(0), src.zones()).collect()
    assert len(nothing) == 24 and {(r.before, r.pct_change) for r in nothing} == {(0.0, None), (None, None)}


SILVER = "pickup_borough string, pickup_location_id long, dropoff_location_id long, congestion_era string, fare_amount double, trip_duration_min long"


def test_change_splits_into_routes_and_fares(spark):
    b, a = "before", "after"
    rows = [("Manhattan", 1, 2, b, 10.0, 5), ("Manhattan", 1, 2, b, 12.0, 5), ("Manhattan", 1, 3, b, 20.0, 9), ("Manhattan", 1, 3, b, None, 9)]
    rows += [("Manhattan", 1, 2, a, 13.0, 5), ("Manhattan", 4, 2, a, 31.0, 5), ("Queens", 1, 2, a, 99.0, 99)]
    got = {r.metric: tuple(r)[1:] for r in AT.change_by_routes(spark.createDataFrame(rows, SILVER)).collect()}
    # shares 2/3, 1/3, 0 become 1/2, 0, 1/2; means 11, 20, - become 13, -, 31
    mix = (1 / 2 - 2 / 3) * 12 + (0 - 1 / 3) * 20 + 1 / 2 * 31
    same = (13 - 11) * (1 / 2 + 2 / 3) / 2
    assert got["fare_amount"] == pytest.approx((14.0, 22.0, mix, same)) and mix + same == pytest.approx(8.0)
    assert got["trip_duration_min"] == pytest.approx((7.0, 5.0, -2.0, 0.0))
    alone = AT.change_by_routes(spark.createDataFrame(rows[:3], SILVER)).collect()
    assert {(r.mean_after, r.route_mix_effect, r.same_route_effect) for r in alone} == {(None, None, None)}


def test_mix_weights_are_the_best_ones():
    pick = np.random.default_rng(4)
    x = pick.random((60, 12))
    true = np.zeros(12)
    true[[2, 5, 7]] = 0.5, 0.3, 0.2
    found = EF.mix_weights(x, x @ true, ridge=1e-9)
    assert found == pytest.approx(true, abs=1e-6)
    target = pick.random(60)
    w = EF.mix_weights(x, target)
    assert w.min() >= 0 and w.sum() == pytest.approx(1)

    def loss(w):
        return ((target - x @ w) ** 2).sum() + 0.01 * (w**2).sum()

    for i in range(12):  # no shift of weight from any series to another helps
        for j in np.flatnonzero(w > 1e-4):
            moved = w.copy()
            moved[i] += 1e-4
            moved[j] -= 1e-4
            assert loss(moved) >= loss(w) - 1e-12


def test_a_planted_effect_is_found(spark):
    pick, rows = np.random.default_rng(5), []
    for i in range(61):
        day = datetime(2024, 12, 1, 9) + timedelta(days=i)
        n = pick.integers(5, 30, 3)
        focus = (n[0] + n[1]) // 2 * 2 if day.year < 2025 else (n[0] + n[1]) // 2
        rows += [(day, "Queens", 10 + k) for k in range(3) for _ in range(2 * n[k])] + [(day, "Manhattan", 1)] * int(focus)
    silver = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_borough string, pickup_location_id long")
    bronze = spark.createDataFrame([(file_name("2024-12"),), (file_name("2025-01"),)], "_source_file string")
    got = EF.synthetic_control(silver, bronze).orderBy("pickup_date").collect()
    assert len(got) == 62 and got[-1].trips == 0  # the calendar goes on after the last trip
    after = [r for r in got[:-1] if r.congestion_era == "after"]
    assert sum(r.trips for r in after) / sum(r.expected_trips for r in after) == pytest.approx(0.5, abs=0.03)
    lonely = EF.synthetic_control(silver.where("pickup_borough = 'Manhattan'"), bronze).collect()
    assert len(lonely) == 62 and {r.expected_trips for r in lonely} == {None}
    assert EF.synthetic_control(silver, bronze.limit(0)).count() == 0


def brute_segments(x, least):
    n, price = len(x), np.mean(np.diff(x) ** 2) * np.log(len(x))
    best = None
    for k in range(n // least):
        for cuts in combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            parts = list(zip(edges, edges[1:]))
            if all(b - a >= least for a, b in parts):
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in parts) + k * price
                if best is None or cost < best[0] - 1e-9:
                    best = (cost, parts)
    return best[1]


def test_segments_equal_brute_force():
    pick = np.random.default_rng(6)
    for jumps in ([0, 0, 0], [0, 5, 5], [0, 5, -3], [9, 0, 9]):
        x = np.repeat(jumps, 6) + pick.normal(size=18)
        assert EF.segments(x, 4) == brute_segments(x, 4)
    assert EF.segments(np.full(50, 13.37)) == [(0, 50)]
    assert EF.segments(np.arange(27.0)) == [(0, 27)]


def test_change_points_on_trips(spark):
    rows = [(datetime(2024, 12, 1, 9) + timedelta(days=i), "Manhattan", 10.0 if i < 31 else 20.0, 5) for i in range(62) for _ in range(2 + i % 2) if i != 40]
    silver = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_borough string, fare_amount double, trip_duration_min long")
    bronze = spark.createDataFrame([(file_name("2024-12"),), (file_name("2025-01"),)], "_source_file string")
    got = {(r.metric, r.first_date): tuple(r)[2:] for r in EF.change_points(silver, bronze).collect()}
    assert got["avg_fare", date(2024, 12, 1)] == (date(2024, 12, 31), 31, 10.0)
    assert got["avg_fare", date(2025, 1, 1)] == (date(2025, 1, 31), 30, 20.0)  # a date without trips has no mean
    assert got["avg_duration_min", date(2024, 12, 1)] == (date(2025, 1, 31), 61, 5.0)
    assert got["trips", date(2024, 12, 1)][1] == 62


def test_interval_matches_theory_and_ignores_order(spark):
    pick = np.random.default_rng(8)
    fares = {"before": np.round(pick.gamma(4, 4, 3000), 2), "after": np.round(pick.gamma(4, 3.8, 2500), 2)}
    rows = [("Manhattan", 1, 1, era, float(x), int(x) + 1) for era, values in fares.items() for x in values]
    df = spark.createDataFrame(rows, SILVER)
    got = {r.metric: r for r in EF.change_interval(df).collect()}["fare_amount"]
    b, a = fares["before"], fares["after"]
    ratio = a.mean() / b.mean()
    spread = 100 * ratio * np.sqrt(a.var() / len(a) / a.mean() ** 2 + b.var() / len(b) / b.mean() ** 2)
    assert got.pct_change == pytest.approx(100 * (ratio - 1))
    assert (got.low, got.high) == pytest.approx((got.pct_change - 1.96 * spread, got.pct_change + 1.96 * spread), abs=0.4 * spread)
    again = {r.metric: r for r in EF.change_interval(df.repartition(7).orderBy(F.rand(3))).collect()}["fare_amount"]
    assert (again.low, again.high) == (got.low, got.high)
    half = EF.change_interval(df.where("congestion_era = 'after'")).collect()
    assert len(half) == 2 and all(r.mean_before is None and r.low is None and r.pct_change is None and r.mean_after for r in half)


def test_summaries_answer_for_any_months(spark, data_dir, scratch):
    silver = E.silver_of(E.sources(spark, f"{data_dir}/sf0.01"))
    lake = Lakehouse(spark, scratch)
    SM.store_summaries(lake, silver)
    months = sorted(r[0] for r in silver.select("pickup_month").distinct().collect())
    got = {r.last_month: r for r in SM.rolling_periods(SM.read_summaries(lake), 3).collect()}
    assert sorted(got) == months
    for month in months[-4:]:
        period = silver.where((F.col("pickup_month") <= month) & (F.months_between(F.lit(month), "pickup_month") < 3))
        n, routes = period.count(), period.select("pickup_location_id", "dropoff_location_id").distinct().count()
        assert got[month].trips == n and abs(got[month].distinct_routes - routes) <= max(1, 0.05 * routes)
        for q, value in ((0.5, got[month].p50_fare), (0.9, got[month].p90_fare)):
            lower, upto = period.agg(F.count_if(F.col("fare_amount") < value), F.count_if(F.col("fare_amount") <= value)).first()
            assert lower <= (q + 0.01) * n and upto >= (q - 0.01) * n
    # one month is replaced by itself
    other = months[3]
    SM.store_summaries(lake, silver.where(F.col("pickup_month") == other).limit(5))
    left = {r.pickup_month: r.trips for r in SM.read_summaries(lake).collect()}
    want = {r[0]: r[1] for r in silver.groupBy("pickup_month").count().collect()}
    assert left == want | {other: 5}
