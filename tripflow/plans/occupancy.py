"""How many trips are under way at once, hour by hour.

Pickups and dropoffs are first added up per second, so the work after that grows
with the length of the period, not with the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.time import ntz
from tripflow.sources.fs import work_root

HOUR = 3600


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per clock hour with any trip under way: the peak, its first instant, and the mean.

    A trip is under way from its pickup up to, but not including, its dropoff,
    to the second, and counts in every hour that it touches. The mean weighs
    each number of trips by the time that it lasts.
    """
    start, end = (F.struct(F.unix_timestamp(c).alias("at"), F.lit(n).alias("n")) for c, n in (("pickup_datetime", 1), ("dropoff_datetime", -1)))
    work_root(trips.sparkSession)
    moves = trips.select(F.inline(F.array(start, end))).groupBy("at").agg(F.sum("n").alias("n")).checkpoint()

    # one row per hour: a few thousand a year, so their running total fits into one task
    hour = F.floor(F.col("at") / HOUR) * HOUR
    hours, order = moves.groupBy(hour.alias("hour")).agg(F.sum("n").alias("n")), Window.orderBy("hour")
    hours = hours.select("hour", "n", F.sum("n").over(order).alias("left"), F.lead("hour").over(order).alias("next"))
    # hours without a pickup or dropoff between two others have rows only while trips go on
    last = F.when(F.col("left") > 0, F.col("next") - HOUR).otherwise(F.col("hour"))
    starts = hours.select(F.explode(F.sequence("hour", last, F.lit(HOUR).cast("long"))).alias("at"), "hour", "left", "n")
    starts = starts.select("at", F.lit(0).alias("n"), (F.col("left") - F.when(F.col("at") == F.col("hour"), F.col("n")).otherwise(0)).alias("carried"))

    points = moves.withColumn("carried", F.lit(None).cast("long")).unionByName(starts).groupBy("at").agg(F.sum("n").alias("n"), F.max("carried").alias("carried"))
    within = Window.partitionBy("hour").orderBy("at")
    levels = points.withColumn("hour", hour).select(
        "hour", "at", (F.sum("n").over(within) + F.first("carried").over(within)).alias("level"),
        (F.coalesce(F.lead("at").over(within), F.col("hour") + HOUR) - F.col("at")).alias("seconds"),
    )
    found = levels.groupBy("hour").agg(
        F.max(F.struct("level", -F.col("at"))).alias("top"), (F.sum(F.col("level") * F.col("seconds")) / HOUR).alias("mean_trips")
    ).where("top.level > 0")

    def moment(seconds):
        return ntz("1970-01-01 00:00:00") + F.make_dt_interval(secs=seconds)

    peak_at = -F.col("top").getField("col2")
    return found.select(moment(F.col("hour")).alias("hour"), F.col("top.level").alias("peak_trips"), moment(peak_at).alias("peak_at"), "mean_trips")
