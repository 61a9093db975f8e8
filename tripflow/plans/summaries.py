"""One small stored summary per pickup month, combined to answer for any period without reading trips.

A summary holds the number of trips and two mergeable sketches: one of the routes
(HyperLogLog) and one of the fares (KLL). Summaries are only ever added; the
newest one of a month counts, so a month can be replaced by itself and readers
never find a month missing.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.sources.layers import Lakehouse

SUMMARIES = "month_summaries"
#: Sizes of the sketches: errors of about 0.8 % of the routes and 0.2 % of the trips' ranks.
ROUTE_BITS, FARE_K = 14, 1600


def summarise(silver: DataFrame) -> DataFrame:
    """The summary of each pickup month in `silver`."""
    route = F.concat_ws(" ", F.coalesce(F.col("pickup_location_id").cast("string"), F.lit("-")), F.coalesce(F.col("dropoff_location_id").cast("string"), F.lit("-")))
    return silver.groupBy("pickup_month").agg(
        F.count("*").alias("trips"), F.hll_sketch_agg(route, ROUTE_BITS).alias("routes"), F.kll_sketch_agg_double("fare_amount", FARE_K).alias("fares")
    )


def store_summaries(lake: Lakehouse, silver: DataFrame) -> int:
    """Store a new summary of each month in `silver`, which must hold all trips of these months; returns their number.

    Other months' summaries aren't touched.
    """
    written = F.lit(datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f"))
    return lake.append(SUMMARIES, summarise(silver).withColumn("written_at", written).coalesce(1))


def read_summaries(lake: Lakehouse) -> DataFrame:
    """The newest summary of every month."""
    newest = Window.partitionBy("pickup_month").orderBy(F.desc("written_at"))
    return lake.read(SUMMARIES).withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place", "written_at")


def combined(summaries: DataFrame, *group: str) -> DataFrame:
    """Trips, distinct routes and fare percentiles of all summaries of each group; without one, of all together."""
    both = summaries.groupBy(*group).agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"), F.kll_merge_agg_double("fares", FARE_K).alias("fares")
    )
    percentiles = [F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(name) for q, name in ((0.5, "p50_fare"), (0.9, "p90_fare"))]
    return both.select(*group, "trips", F.hll_sketch_estimate("routes").alias("distinct_routes"), *percentiles)


def rolling_periods(summaries: DataFrame, months: int = 3) -> DataFrame:
    """For every month with trips, the period of that many calendar months ending with it."""
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(F.to_date("pickup_month"), i).cast("timestamp_ntz"))
    present = summaries.select(F.col("pickup_month").alias("last_month"))
    return combined(summaries.withColumn("last_month", F.explode(ends)).join(present, "last_month", "left_semi"), "last_month")
