"""Analyses of the fee's effect, all aggregations over Silver.

Each function takes Silver (stored or as a lazy plan) and returns a small
DataFrame.  They group first and only then sort, rank or window, so the rows
that are ordered are groups - eras, hours, zones, routes - never raw trips.
Means are exact on the two-decimal inputs and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import sqltext as sql
from tripflow.functions.numeric import exact_mean, exact_sum, round_ratio, scaled_units, unrounded_mean
from tripflow.functions.time import fee_era
from tripflow.operators.aggregates import exact_lower_quantiles, top_k_per_group
from tripflow.operators.enrich import bounded_broadcast
from tripflow.settings import DEFAULT


def _trips(name: str = "trips") -> Column:
    return F.count(F.lit(1)).alias(name)


def _focus(silver: DataFrame, focus_borough: str) -> DataFrame:
    return silver.filter(F.col("pickup_borough") == F.lit(focus_borough))


def _known_borough(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("pickup_borough").isNotNull())


def _share_of_group(df: DataFrame, group: list[str], digits: int = 4) -> DataFrame:
    """Adds share = trips / total trips of the group, over already aggregated rows."""
    w = Window.partitionBy(*group)
    return df.withColumn("share", round_ratio(F.col("trips"), F.sum("trips").over(w), digits))


# ---------------------------------------------------------------- distributions
def duration_quantiles_by_era(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Exact lower median and 90th percentile of duration for focus-borough pickups per era."""
    q = exact_lower_quantiles(
        _focus(silver, focus_borough),
        ["congestion_era"],
        "trip_duration_min",
        {"p50_minutes": 0.5, "p90_minutes": 0.9},
        count_col="trips",
    )
    return q.select(
        "congestion_era",
        F.col("trips").cast("long"),
        F.col("p50_minutes").cast("long"),
        F.col("p90_minutes").cast("long"),
    ).orderBy("congestion_era")


def duration_histogram_by_era(silver: DataFrame) -> DataFrame:
    """Trips per five-minute duration bin (1-5, ..., 56-60, then 61 for above an hour) per era."""
    d = F.col("trip_duration_min")
    bin_start = F.when(d <= 60, F.floor((d - 1) / 5) * 5 + 1).otherwise(F.lit(61)).cast("long")
    hist = silver.groupBy("congestion_era", bin_start.alias("bin_start")).agg(_trips())
    return _share_of_group(hist, ["congestion_era"]).orderBy("congestion_era", "bin_start")


def approx_fare_quantiles_by_era(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Approximate fare percentiles (rank error far below 1% of the group) per era."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], 10000)
    out = _focus(silver, focus_borough).groupBy("congestion_era").agg(_trips(), q.alias("_q"))
    return out.select(
        "congestion_era",
        "trips",
        F.col("_q")[0].alias("p50_fare"),
        F.col("_q")[1].alias("p90_fare"),
        F.col("_q")[2].alias("p99_fare"),
    ).orderBy("congestion_era")


def approx_duration_quantiles_by_hour(silver: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of duration per pickup hour and era."""
    q = F.percentile_approx("trip_duration_min", [0.5, 0.9], 10000)
    out = silver.groupBy("pickup_hour", "congestion_era").agg(_trips(), q.alias("_q"))
    return out.select(
        "pickup_hour",
        "congestion_era",
        "trips",
        F.col("_q")[0].cast("long").alias("p50_minutes"),
        F.col("_q")[1].cast("long").alias("p90_minutes"),
    ).orderBy("pickup_hour", "congestion_era")


def approx_distinct_routes_by_era(silver: DataFrame) -> DataFrame:
    """Exact trips and a HyperLogLog estimate of distinct (pickup, dropoff) id pairs per era."""
    route = F.xxhash64("pickup_location_id", "dropoff_location_id")
    return (
        silver.groupBy("congestion_era")
        .agg(_trips(), F.approx_count_distinct(route, 0.01).cast("long").alias("distinct_routes"))
        .orderBy("congestion_era")
    )


# ---------------------------------------------------------------- before / after comparisons
def borough_congestion_impact(silver: DataFrame) -> DataFrame:
    """The before/after comparison for every known pickup borough."""
    return (
        _known_borough(silver)
        .groupBy("pickup_borough", "congestion_era")
        .agg(
            _trips(),
            exact_mean(F.col("fare_amount"), 2).alias("avg_fare"),
            exact_mean(F.col("trip_distance"), 2).alias("avg_distance"),
            exact_mean(F.col("trip_duration_min"), 1, scale=0).alias("avg_duration_min"),
            exact_mean(F.col("cbd_congestion_fee"), 3).alias("avg_congestion_fee"),
        )
        .orderBy("pickup_borough", "congestion_era")
    )


def monthly_congestion_impact(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough, fee_start: str = DEFAULT.fee_start) -> DataFrame:
    """Focus-borough trips and rounded means per pickup month, stray months included."""
    out = (
        _focus(silver, focus_borough)
        .groupBy("pickup_month")
        .agg(
            _trips(),
            exact_mean(F.col("fare_amount"), 2).alias("avg_fare"),
            exact_mean(F.col("trip_duration_min"), 1, scale=0).alias("avg_duration_min"),
            exact_mean(F.col("cbd_congestion_fee"), 3).alias("avg_congestion_fee"),
        )
    )
    return out.select(
        "pickup_month",
        fee_era(F.col("pickup_month"), fee_start).alias("congestion_era"),
        "trips",
        "avg_fare",
        "avg_duration_min",
        "avg_congestion_fee",
    ).orderBy("pickup_month")


def daily_focus_trips(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough, fee_start: str = DEFAULT.fee_start) -> DataFrame:
    """Daily focus-borough trips, mean fare and mean fee."""
    out = (
        _focus(silver, focus_borough)
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(
            _trips(),
            exact_mean(F.col("fare_amount"), 2).alias("avg_fare"),
            exact_mean(F.col("cbd_congestion_fee"), 3).alias("avg_congestion_fee"),
        )
    )
    return out.select(
        "pickup_date",
        fee_era(F.col("pickup_date").cast("timestamp_ntz"), fee_start).alias("congestion_era"),
        "trips",
        "avg_fare",
        "avg_congestion_fee",
    ).orderBy("pickup_date")


def fee_did_effect(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Difference-in-differences of mean fare and duration, focus borough against the other known boroughs."""
    grp = F.when(F.col("pickup_borough") == F.lit(focus_borough), F.lit("focus")).otherwise(F.lit("other"))
    cells = (
        _known_borough(silver)
        .groupBy(grp.alias("grp"), "congestion_era")
        .agg(
            unrounded_mean(F.col("fare_amount"), 2).alias("fare_amount"),
            unrounded_mean(F.col("trip_duration_min"), 0).alias("trip_duration_min"),
        )
    )

    def cell(metric: str, g: str, era: str) -> Column:
        return F.max(F.when((F.col("grp") == g) & (F.col("congestion_era") == era), F.col(metric)))

    aggs = []
    for m in ("fare_amount", "trip_duration_min"):
        for g in ("focus", "other"):
            for era in ("before", "after"):
                aggs.append(cell(m, g, era).alias(f"{m}__{g}_{era}"))
    wide = cells.agg(*aggs)
    rows = []
    for m in ("fare_amount", "trip_duration_min"):
        fb, fa = F.col(f"{m}__focus_before"), F.col(f"{m}__focus_after")
        ob, oa = F.col(f"{m}__other_before"), F.col(f"{m}__other_after")
        rows.append(
            F.struct(
                F.lit(m).alias("metric"),
                fb.alias("focus_before"),
                fa.alias("focus_after"),
                ob.alias("other_before"),
                oa.alias("other_after"),
                ((fa - fb) - (oa - ob)).alias("did"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def zone_demand_change(silver: DataFrame) -> DataFrame:
    """Trips before and after per pickup zone name, with the percentage change."""
    era = F.col("congestion_era")
    b = F.col("pickup_borough")
    out = (
        silver.filter(F.col("pickup_zone").isNotNull())
        .groupBy("pickup_zone")
        .agg(
            F.when((F.min(b) == F.max(b)) & (F.count(b) == F.count(F.lit(1))), F.min(b)).alias("pickup_borough"),
            F.count_if(era == "before").alias("trips_before"),
            F.count_if(era == "after").alias("trips_after"),
        )
    )
    return out.withColumn(
        "pct_change",
        round_ratio(F.col("trips_after") - F.col("trips_before"), F.col("trips_before"), 1, shift=2),
    ).orderBy("pickup_zone")


def speed_by_hour_era(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Focus-borough miles over minutes per pickup hour and era (a ratio of sums)."""
    miles_units = F.sum(scaled_units(F.col("trip_distance"), 2))
    minutes = F.sum("trip_duration_min").cast("long")
    return (
        _focus(silver, focus_borough)
        .groupBy("pickup_hour", "congestion_era")
        .agg(
            _trips(),
            (miles_units.cast("double") / F.lit(100.0)).alias("miles"),
            minutes.alias("minutes"),
            round_ratio(miles_units * F.lit(60), minutes, 2, shift=-2).alias("avg_speed_mph"),
        )
        .orderBy("pickup_hour", "congestion_era")
    )


# ---------------------------------------------------------------- demand and mix
def demand_by_weekday_hour(silver: DataFrame) -> DataFrame:
    """Trips and rounded mean fare per weekday, pickup hour and era."""
    return (
        silver.groupBy("pickup_day_of_week", "pickup_hour", "congestion_era")
        .agg(_trips(), exact_mean(F.col("fare_amount"), 2).alias("avg_fare"))
        .orderBy("pickup_day_of_week", "pickup_hour", "congestion_era")
    )


def borough_flows_by_era(silver: DataFrame) -> DataFrame:
    """Origin-destination borough matrix per era, NULL (unmatched) ends included."""
    return (
        silver.groupBy("pickup_borough", "dropoff_borough", "congestion_era")
        .agg(_trips(), exact_mean(F.col("trip_duration_min"), 1, scale=0).alias("avg_duration_min"))
        .orderBy("pickup_borough", "dropoff_borough", "congestion_era")
    )


def payment_mix_by_era(silver: DataFrame) -> DataFrame:
    """Share of trips per payment code within each era, with the mean tip."""
    mix = silver.groupBy("congestion_era", "payment_type").agg(
        _trips(), exact_mean(F.col("tip_amount"), 2).alias("avg_tip")
    )
    return _share_of_group(mix, ["congestion_era"]).select(
        "congestion_era", "payment_type", "trips", "share", "avg_tip"
    ).orderBy("congestion_era", "payment_type")


def tip_rate_by_borough_era(silver: DataFrame, card_payment: int = 1) -> DataFrame:
    """Tips over fares (ratio of exact sums) on card-paid trips per known borough and era."""
    card = _known_borough(silver).filter(F.col("payment_type") == card_payment)
    return (
        card.groupBy("pickup_borough", "congestion_era")
        .agg(
            _trips("card_trips"),
            round_ratio(
                F.sum(scaled_units(F.col("tip_amount"))), F.sum(scaled_units(F.col("fare_amount"))), 4
            ).alias("tip_rate"),
        )
        .orderBy("pickup_borough", "congestion_era")
    )


def airport_pickups_by_era(silver: DataFrame, zones: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Valid trips starting at airport zones, per zone id and era."""
    airports = bounded_broadcast(
        zones.filter(F.col("service_zone") == F.lit(service_zone)).select(F.col("LocationID").alias("_id")).distinct()
    )
    rows = silver.join(airports, silver["pickup_location_id"] == airports["_id"], "left_semi")
    return (
        rows.groupBy("pickup_location_id", "congestion_era")
        .agg(
            F.max("pickup_zone").alias("pickup_zone"),
            _trips(),
            exact_mean(F.col("fare_amount"), 2).alias("avg_fare"),
            exact_mean(F.col("trip_duration_min"), 1, scale=0).alias("avg_duration_min"),
        )
        .orderBy("pickup_location_id", "congestion_era")
    )


def fee_coverage_by_zone(silver: DataFrame) -> DataFrame:
    """After the fee start: share of trips per pickup zone id that paid the fee."""
    fee = F.col("cbd_congestion_fee")
    out = (
        silver.filter(F.col("congestion_era") == "after")
        .groupBy("pickup_location_id")
        .agg(
            F.max("pickup_zone").alias("pickup_zone"),
            _trips(),
            F.count_if(fee > 0).alias("fee_trips"),
            exact_sum(fee).alias("fee_revenue"),
        )
    )
    return out.select(
        "pickup_location_id",
        "pickup_zone",
        "trips",
        "fee_trips",
        round_ratio(F.col("fee_trips"), F.col("trips"), 4).alias("fee_share"),
        "fee_revenue",
    ).orderBy("pickup_location_id")


def revenue_by_month_borough(silver: DataFrame) -> DataFrame:
    """Monthly revenue and fee revenue per known pickup borough."""
    return (
        _known_borough(silver)
        .groupBy("pickup_month", "pickup_borough")
        .agg(
            _trips(),
            exact_sum(F.col("total_amount")).alias("total_revenue"),
            exact_sum(F.col("cbd_congestion_fee")).alias("fee_revenue"),
        )
        .orderBy("pickup_month", "pickup_borough")
    )


def top_routes_by_era(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest zone-name routes within each era, ranked 1..k."""
    routes = (
        silver.filter(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .groupBy("congestion_era", "pickup_zone", "dropoff_zone")
        .agg(_trips(), exact_mean(F.col("fare_amount"), 2).alias("avg_fare"))
    )
    order = [F.col("trips").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()]
    ranked = top_k_per_group(routes, ["congestion_era"], k, order, "route_rank")
    return ranked.select(
        "congestion_era", "route_rank", "pickup_zone", "dropoff_zone", "trips", "avg_fare"
    ).orderBy("congestion_era", "route_rank")


def counterfactual_demand_forecast(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough, fee_start: str = DEFAULT.fee_start) -> DataFrame:
    """Seasonal-naive forecast of after-fee focus-borough demand per weekday and hour.

    From before-fee history, the expected trips of a (weekday, hour) slot on one
    day is the slot's before-fee trips divided by the number of before-fee days
    of that weekday.  The forecast for the after-fee period multiplies it by the
    number of after-fee days of that weekday, and is compared with the actual
    after-fee trips.  Days are the dates with focus pickups in the
    month that the trip's file covers; trips on other dates, such as those with a
    stray clock value, count neither as days nor as trips.
    """
    in_month = F.date_format("pickup_datetime", "yyyy-MM") == F.regexp_extract("_source_file", r"(\d{4}-\d{2})", 1)
    hours = _focus(silver, focus_borough).groupBy("congestion_era", "pickup_day_of_week", "pickup_hour", F.to_date("pickup_datetime").alias("d")).agg(
        _trips(), F.max(in_month).alias("in_month")
    )
    # from here on there are 24 rows a date
    hours = hours.withColumn("counted", F.max("in_month").over(Window.partitionBy("d"))).where("counted")
    era = F.col("congestion_era")
    slots = hours.groupBy("pickup_day_of_week", "pickup_hour").agg(
        F.sum(F.when(era == "before", F.col("trips")).otherwise(0)).alias("before_trips"),
        F.sum(F.when(era == "after", F.col("trips")).otherwise(0)).alias("actual_trips"),
    )
    days = (
        hours.select("pickup_day_of_week", "congestion_era", "d")
        .distinct()
        .groupBy("pickup_day_of_week")
        .agg(F.count_if(era == "before").alias("before_days"), F.count_if(era == "after").alias("after_days"))
    )
    out = slots.join(days, "pickup_day_of_week", "left")
    forecast = F.when(
        F.col("before_days") > 0,
        F.col("before_trips").cast("double") * F.col("after_days") / F.col("before_days"),
    )
    return out.select(
        "pickup_day_of_week",
        "pickup_hour",
        "before_days",
        "after_days",
        "before_trips",
        F.round(forecast, 2).alias("forecast_trips"),
        "actual_trips",
        F.round(F.col("actual_trips") - forecast, 2).alias("difference"),
        F.round(F.try_divide((F.col("actual_trips") - forecast) * 100, forecast), 1).alias("pct_change"),
    ).orderBy("pickup_day_of_week", "pickup_hour")


def covered_dates(bronze: DataFrame) -> DataFrame:
    """Every date of the months that Bronze's files cover, with or without trips."""
    first = F.try_to_date(F.concat(F.regexp_extract("_source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    months = bronze.select("_source_file").distinct().select(first.alias("first")).where("first is not null").distinct()
    return months.select(F.explode(F.sequence("first", F.last_day("first"))).alias("date"))


def calendar_adjusted_change(
    silver: DataFrame, bronze: DataFrame, focus_borough: str = DEFAULT.focus_borough, fee_start: str = DEFAULT.fee_start
) -> DataFrame:
    """Focus-borough trips per day before and after the fee start, by weekday and over all weekdays.

    The calendar is every date of the months that Bronze's files cover, with or
    without trips; trips on other dates are left out. The daily value of 'All'
    is the mean of the weekdays' values, so that each weekday weighs the same in
    both periods. It is NULL if a weekday has no date in a period.
    """
    dates = covered_dates(bronze)
    per_date = _focus(silver, focus_borough).groupBy(F.to_date("pickup_datetime").alias("date")).agg(_trips())
    after = F.col("date") >= F.lit(fee_start[:10]).cast("date")
    trips = F.coalesce("trips", F.lit(0))
    week = dates.join(per_date, "date", "left").groupBy(F.date_format("date", "EEEE").alias("day")).agg(
        F.count_if(~after).alias("days_before"), F.count_if(after).alias("days_after"),
        F.sum(F.when(after, 0).otherwise(trips)).alias("trips_before"), F.sum(F.when(after, trips).otherwise(0)).alias("trips_after"),
    )
    week = week.withColumns({f"daily_{x}": F.try_divide(f"trips_{x}", f"days_{x}") for x in ("before", "after")})
    totals = [F.sum(c).alias(c) for c in ("days_before", "days_after", "trips_before", "trips_after")]
    means = [F.when(F.count(c) == F.count("*"), F.avg(c)).alias(c) for c in ("daily_before", "daily_after")]
    both = week.withColumn("weekday", F.explode(F.array("day", F.lit("All")))).groupBy("weekday").agg(*totals, *means)
    change = F.try_divide(F.col("daily_after") - F.col("daily_before"), F.col("daily_before")) * 100
    return both.withColumn("pct_change", change)


def approx_top_routes(silver: DataFrame, report_share: float = 0.0015, error_share: float = 0.0005) -> DataFrame:
    """Heavy-hitter routes by location ids in one bounded-memory pass.

    Routes with an estimated count of at least `report_share` of all trips are
    reported; estimates undercount by at most `error_share` of all trips.  With
    the defaults every route above 0.2% of trips appears, none below 0.1% does,
    and each estimate is within 0.05% of trips of the true count.
    """
    route = F.struct("pickup_location_id", "dropoff_location_id")
    tracked = min(1_000_000, int(8 / error_share))
    top = F.call_function("approx_top_k", F.to_json(route), F.lit(int(1 / report_share) + 1), F.lit(tracked))
    found = silver.agg(top.alias("top"), F.count("*").alias("trips"))
    counts = found.select("trips", F.inline("top")).where(F.col("count") >= F.col("trips") * F.lit(report_share))
    routes = counts.select(F.from_json("item", "pickup_location_id long, dropoff_location_id long").alias("r"), F.col("count").alias("est_trips"))
    return routes.select("r.*", "est_trips").orderBy(F.desc("est_trips"), "pickup_location_id", "dropoff_location_id")


# ---------------------------------------------------------------- check SQL, over Silver
_FOCUS = "pickup_borough = 'Manhattan'"

DURATION_QUANTILES_SQL = f"""
SELECT congestion_era, CAST(MAX(n) AS BIGINT) AS trips,
       MIN(trip_duration_min) FILTER (WHERE cum * 2 >= n) AS p50_minutes,
       MIN(trip_duration_min) FILTER (WHERE cum * 10 >= n * 9) AS p90_minutes
FROM (
    SELECT congestion_era, trip_duration_min,
           SUM(c) OVER (PARTITION BY congestion_era ORDER BY trip_duration_min) AS cum,
           SUM(c) OVER (PARTITION BY congestion_era) AS n
    FROM (SELECT congestion_era, trip_duration_min, COUNT(*) AS c FROM silver WHERE {_FOCUS} GROUP BY 1, 2)
)
GROUP BY 1 ORDER BY 1"""

DURATION_HISTOGRAM_SQL = f"""
SELECT congestion_era, bin_start, trips, {sql.ratio('trips', 'SUM(trips) OVER (PARTITION BY congestion_era)', 4)} AS share
FROM (
    SELECT congestion_era,
           CAST(CASE WHEN trip_duration_min <= 60 THEN (trip_duration_min - 1) // 5 * 5 + 1 ELSE 61 END AS BIGINT) AS bin_start,
           COUNT(*) AS trips
    FROM silver GROUP BY 1, 2
) ORDER BY 1, 2"""

BOROUGH_IMPACT_SQL = f"""
SELECT pickup_borough, congestion_era, COUNT(*) AS trips,
       {sql.mean('fare_amount', 2)} AS avg_fare, {sql.mean('trip_distance', 2)} AS avg_distance,
       {sql.mean('trip_duration_min', 1, 0)} AS avg_duration_min, {sql.mean('cbd_congestion_fee', 3)} AS avg_congestion_fee
FROM silver WHERE pickup_borough IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_IMPACT_SQL = f"""
SELECT pickup_month,
       CASE WHEN pickup_month >= TIMESTAMP '2025-01-01' THEN 'after' ELSE 'before' END AS congestion_era,
       COUNT(*) AS trips, {sql.mean('fare_amount', 2)} AS avg_fare,
       {sql.mean('trip_duration_min', 1, 0)} AS avg_duration_min, {sql.mean('cbd_congestion_fee', 3)} AS avg_congestion_fee
FROM silver WHERE {_FOCUS} GROUP BY 1 ORDER BY 1"""

DAILY_FOCUS_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       CASE WHEN CAST(pickup_datetime AS DATE) >= DATE '2025-01-01' THEN 'after' ELSE 'before' END AS congestion_era,
       COUNT(*) AS trips, {sql.mean('fare_amount', 2)} AS avg_fare, {sql.mean('cbd_congestion_fee', 3)} AS avg_congestion_fee
FROM silver WHERE {_FOCUS} GROUP BY 1 ORDER BY 1"""

ZONE_DEMAND_SQL = f"""
SELECT pickup_zone,
       CASE WHEN MIN(pickup_borough) = MAX(pickup_borough) AND COUNT(pickup_borough) = COUNT(*) THEN MIN(pickup_borough) END
           AS pickup_borough,
       COUNT(*) FILTER (WHERE congestion_era = 'before') AS trips_before,
       COUNT(*) FILTER (WHERE congestion_era = 'after') AS trips_after,
       {sql.ratio("COUNT(*) FILTER (WHERE congestion_era = 'after') - COUNT(*) FILTER (WHERE congestion_era = 'before')",
                  "COUNT(*) FILTER (WHERE congestion_era = 'before')", 1, 2)} AS pct_change
FROM silver WHERE pickup_zone IS NOT NULL GROUP BY 1 ORDER BY 1"""

SPEED_SQL = f"""
SELECT pickup_hour, congestion_era, COUNT(*) AS trips, {sql.total('trip_distance')} AS miles,
       SUM(trip_duration_min)::BIGINT AS minutes,
       {sql.ratio(f"SUM({sql.units('trip_distance')}) * 60", 'SUM(trip_duration_min)', 2, -2)} AS avg_speed_mph
FROM silver WHERE {_FOCUS} GROUP BY 1, 2 ORDER BY 1, 2"""

WEEKDAY_HOUR_SQL = f"""
SELECT pickup_day_of_week, pickup_hour, congestion_era, COUNT(*) AS trips, {sql.mean('fare_amount', 2)} AS avg_fare
FROM silver GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

BOROUGH_FLOWS_SQL = f"""
SELECT pickup_borough, dropoff_borough, congestion_era, COUNT(*) AS trips,
       {sql.mean('trip_duration_min', 1, 0)} AS avg_duration_min
FROM silver GROUP BY 1, 2, 3"""

PAYMENT_MIX_SQL = f"""
SELECT congestion_era, payment_type, trips,
       {sql.ratio('trips', 'SUM(trips) OVER (PARTITION BY congestion_era)', 4)} AS share, avg_tip
FROM (SELECT congestion_era, payment_type, COUNT(*) AS trips, {sql.mean('tip_amount', 2)} AS avg_tip
      FROM silver GROUP BY 1, 2)"""

TIP_RATE_SQL = f"""
SELECT pickup_borough, congestion_era, COUNT(*) AS card_trips,
       {sql.ratio(f"SUM({sql.units('tip_amount')})", f"SUM({sql.units('fare_amount')})", 4)} AS tip_rate
FROM silver WHERE payment_type = 1 AND pickup_borough IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

AIRPORT_PICKUPS_SQL = f"""
SELECT pickup_location_id, congestion_era, MAX(pickup_zone) AS pickup_zone, COUNT(*) AS trips,
       {sql.mean('fare_amount', 2)} AS avg_fare, {sql.mean('trip_duration_min', 1, 0)} AS avg_duration_min
FROM silver
WHERE pickup_location_id IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports')
GROUP BY 1, 2 ORDER BY 1, 2"""

FEE_COVERAGE_SQL = f"""
SELECT pickup_location_id, MAX(pickup_zone) AS pickup_zone, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE cbd_congestion_fee > 0) AS fee_trips,
       {sql.ratio('COUNT(*) FILTER (WHERE cbd_congestion_fee > 0)', 'COUNT(*)', 4)} AS fee_share,
       {sql.total('cbd_congestion_fee')} AS fee_revenue
FROM silver WHERE congestion_era = 'after' GROUP BY 1 ORDER BY 1"""

REVENUE_MONTH_BOROUGH_SQL = f"""
SELECT pickup_month, pickup_borough, COUNT(*) AS trips,
       {sql.total('total_amount')} AS total_revenue, {sql.total('cbd_congestion_fee')} AS fee_revenue
FROM silver WHERE pickup_borough IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

TOP_ROUTES_BY_ERA_SQL = f"""
SELECT congestion_era, route_rank, pickup_zone, dropoff_zone, trips, avg_fare
FROM (
    SELECT *, row_number() OVER (PARTITION BY congestion_era ORDER BY trips DESC, pickup_zone, dropoff_zone) AS route_rank
    FROM (SELECT congestion_era, pickup_zone, dropoff_zone, COUNT(*) AS trips, {sql.mean('fare_amount', 2)} AS avg_fare
          FROM silver WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2, 3)
) WHERE route_rank <= 10 ORDER BY 1, 2"""
