"""Calendar expressions and exact rounding, including the cases a naive spelling gets wrong."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tripflow.plans import analyses
from tripflow.functions import day_name, exact_mean, fee_era, minute_boundaries, month_start, pickup_hour
from tripflow.functions.numeric import exact_sum, round_half_away, round_ratio, scaled_units
from tripflow.functions.time import hour_start, utc_instant


def _ntz(spark, pairs):
    rows = [(a, b) for a, b in pairs]
    return spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )


@pytest.mark.parametrize(
    "start,end,minutes",
    [
        ("2025-01-10 08:00:59", "2025-01-10 08:01:01", 1),
        ("2025-01-10 08:00:01", "2025-01-10 08:00:59", 0),
        ("2025-01-10 08:00:00", "2025-01-11 08:00:59", 1440),
        ("2025-01-10 08:00:59", "2025-01-11 08:01:00", 1441),
        ("2025-01-10 08:30:00", "2025-01-10 08:25:00", -5),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.25", 1),
        ("1969-12-31 23:58:30", "1969-12-31 23:59:59.9", 1),
    ],
)
def test_minute_boundaries(spark, start, end, minutes):
    df = _ntz(spark, [(start, end)])
    assert df.select(minute_boundaries(F.col("a"), F.col("b"))).first()[0] == minutes


def test_calendar_features_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = (
                _ntz(spark, [("2025-03-09 02:30:00", "2025-03-09 03:10:00")])
                .select(
                    minute_boundaries(F.col("a"), F.col("b")).alias("m"),
                    pickup_hour(F.col("a")).alias("h"),
                    day_name(F.col("a")).alias("d"),
                    month_start(F.col("a")).alias("ms"),
                )
                .first()
            )
            assert (r.m, r.h, r.d, r.ms) == (40, 2, "Sunday", datetime(2025, 3, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_fee_era_at_cutoff(spark):
    df = _ntz(spark, [("2025-01-01 00:00:00", "2024-12-31 23:59:59.999999")])
    r = df.select(fee_era(F.col("a"), "2025-01-01 00:00:00"), fee_era(F.col("b"), "2025-01-01 00:00:00")).first()
    assert tuple(r) == ("after", "before")


@pytest.mark.parametrize(
    "values,digits,expected",
    [
        ([1.00, 1.01], 2, 1.01),  # exact mean 1.005 rounds away from zero
        ([2.67, 2.68], 2, 2.68),
        ([-0.12, -0.13], 2, -0.13),
        ([1.0, None, 3.0], 2, 2.0),  # NULL is skipped
        ([0.75, 0.75, 0.0], 3, 0.5),
    ],
)
def test_exact_mean_rounds_half_away(spark, values, digits, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert df.agg(exact_mean(F.col("x"), digits)).first()[0] == expected


def test_exact_mean_of_no_value_is_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert df.agg(exact_mean(F.col("x"), 2)).first()[0] is None


def test_exact_sum_does_not_depend_on_order(spark):
    vals = [0.1, 0.2, 0.3, 1e6 + 0.01, -1e6] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    sums = {df.repartition(n).agg(exact_sum(F.col("x"))).first()[0] for n in (1, 3, 7)}
    assert sums == {round(sum(0.6 + 0.01 for _ in range(50)), 2)}


def test_round_ratio_and_driver_rounding_agree(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, None]
    assert round_half_away(0.125, 2) == 0.13 and round_half_away(-0.125, 2) == -0.13


def test_calendar_features_before_1970(spark):
    df = _ntz(spark, [("1969-12-31 23:59:59.5", "1969-12-28 05:00:00")])
    r = df.select(pickup_hour(F.col("a")), day_name(F.col("a")), pickup_hour(F.col("b")), day_name(F.col("b"))).first()
    assert tuple(r) == (23, "Wednesday", 5, "Sunday")


def test_ratios_round_exactly_near_ties(spark):
    from tripflow.functions.numeric import round_ratio

    cases = [(1_000_000, 2_000_001, 0.0), (1, 2, 1.0), (-1, 2, -1.0), (-1_000_000, 2_000_001, 0.0), (7, 2, 4.0), (5, 0, None), (None, 3, None)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    assert [r[0] for r in df.select(round_ratio(df.n, df.d, 0)).collect()] == [w for _, _, w in cases]


def test_duration_quantiles_per_hour_and_era(spark):
    rows = [(8, "before", m) for m in range(1, 11)] + [(8, "after", 7), (9, "before", 3), (9, "before", 40), (9, "before", 5)]
    silver = spark.createDataFrame(rows, "pickup_hour int, congestion_era string, trip_duration_min long")
    got = [tuple(r) for r in analyses.approx_duration_quantiles_by_hour(silver).collect()]
    assert got == [(8, "after", 1, 7, 7), (8, "before", 10, 5, 9), (9, "before", 3, 5, 40)]


def test_units_round_like_decimal_numbers_but_without_them(spark):
    values = [0.285, -0.285, 0.125, -0.125, 0.0049999999999999999, 1.005, 1e13 + 0.125, 9e15, 1e17, -0.0, float("nan"), float("inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for scale in (0, 2):
        units = df.select("x", scaled_units(F.col("x"), scale).alias("units"))
        assert units.where(~F.col("units").eqNullSafe(F.round(F.col("x") * 10**scale).try_cast("long"))).collect() == []
        assert "round(" not in units._jdf.queryExecution().optimizedPlan().toString()


def test_hours_and_instants_of_pickups_are_plain_arithmetic(spark):
    times = ["2025-03-09 02:30:00.25", "1969-12-31 23:59:59.5", "2024-02-29 23:59:59.999999", "1970-01-01 00:00:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            a = F.col("a")
            df = _ntz(spark, [(t, t) for t in times]).select(a, hour_start(a).cast("string").alias("hour"), F.unix_micros(utc_instant(a)).alias("micros"))
            assert [(r.hour[:19], r.micros) for r in df.collect()] == [
                (f"{t[:13]}:00:00", round((datetime.fromisoformat(t) - datetime(1970, 1, 1)).total_seconds() * 1_000_000)) for t in times
            ]
            # calendar fields, which are slow to take, are left to times before 1970
            assert all("CASE WHEN >=(a" in str(c) for c in (hour_start(a), utc_instant(a)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
