"""Silver validity rules and the standardised, derived trip columns.

Each rule is a named boolean expression over Bronze columns.  A row passes a
rule only when the expression is TRUE; NULL fails, so a trip without a
passenger count is dropped.  The rules are applied before any join, and
Catalyst pushes the comparisons into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.time import day_name, fee_era, minute_boundaries, month_start, pickup_hour

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def raw_duration() -> Column:
    """Minute boundaries crossed between Bronze pickup and dropoff."""
    return minute_boundaries(F.col(PICKUP), F.col(DROPOFF))


def silver_rules() -> list[tuple[str, Column]]:
    """The seven named validity rules, in report order."""
    return [
        ("fare_positive", F.col("fare_amount") > 0),
        ("total_positive", F.col("total_amount") > 0),
        ("distance_positive", F.col("trip_distance") > 0),
        ("distance_below_100", F.col("trip_distance") < 100),
        ("passengers_1_to_6", F.col("passenger_count").between(1, 6)),
        ("dropoff_after_pickup", F.col(DROPOFF) > F.col(PICKUP)),
        ("duration_1_to_1440", raw_duration().between(1, 1440)),
    ]


def passes(cond: Column) -> Column:
    """TRUE only when the condition is TRUE (NULL counts as failing)."""
    return F.coalesce(cond, F.lit(False))


def all_rules_pass() -> Column:
    """Conjunction of the rules; NULL drops the row in a filter, and the plain
    comparisons are pushed into the Parquet scan."""
    return reduce(lambda a, b: a & b, [c for _, c in silver_rules()])


def valid_trips(bronze: DataFrame) -> DataFrame:
    """Bronze rows meeting every rule; repeats stay."""
    return bronze.filter(all_rules_pass())


def kept_flag() -> Column:
    """TRUE when a row meets every rule, FALSE otherwise (never NULL)."""
    return passes(all_rules_pass())


def failed_rule_names() -> Column:
    """Array of the names of rules a row fails, in rule order (empty when it passes all)."""
    names = [F.when(~passes(c), F.lit(n)) for n, c in silver_rules()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def standardise(trips: DataFrame, fee_start: str) -> DataFrame:
    """Silver columns before the zone lookup, renamed and derived from Bronze columns.

    The fee column may be absent when only older files were loaded; it then
    reads 0 like any missing fee.
    """
    fee = F.col("cbd_congestion_fee") if "cbd_congestion_fee" in trips.columns else F.lit(None)
    pickup = F.col(PICKUP)
    return trips.select(
        F.col("VendorID").cast("long").alias("vendor_id"),
        pickup.alias("pickup_datetime"),
        F.col(DROPOFF).alias("dropoff_datetime"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("payment_type").cast("long").alias("payment_type"),
        F.col("PULocationID").cast("long").alias("pickup_location_id"),
        F.col("DOLocationID").cast("long").alias("dropoff_location_id"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("congestion_surcharge").cast("double").alias("congestion_surcharge"),
        F.coalesce(fee.cast("double"), F.lit(0.0)).alias("cbd_congestion_fee"),
        F.col("_source_file"),
        raw_duration().alias("trip_duration_min"),
        pickup_hour(pickup).alias("pickup_hour"),
        day_name(pickup).alias("pickup_day_of_week"),
        month_start(pickup).alias("pickup_month"),
        fee_era(pickup, fee_start).alias("congestion_era"),
    )
