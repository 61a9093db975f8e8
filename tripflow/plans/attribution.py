"""What the headline change is made of: the cleaning rules' share in it, and that of the routes ridden.

Trips are summed up by rule or by route in one pass; everything after that
works on the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import scaled_units
from tripflow.functions.time import fee_era
from tripflow.operators.enrich import enrich_zones
from tripflow.operators.rules import PICKUP, failed_rule_names, raw_duration, silver_rules
from tripflow.settings import DEFAULT, Settings

#: Metrics of a trip, with the decimals of their values.
METRICS = {"fare_amount": 2, "trip_duration_min": 0}


def rule_sensitivity(bronze: DataFrame, zones: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The headline of both eras if one cleaning rule were left out, for each rule, and with all rules.

    A trip that fails one rule only counts where that rule is left out; one that
    fails several never counts.
    """
    failed = failed_rule_names()
    trips = bronze.where(F.size(failed) <= 1).select(
        F.col("PULocationID").cast("long").alias("pickup_location_id"), F.col("DOLocationID").cast("long").alias("dropoff_location_id"),
        F.get(failed, F.lit(0)).alias("failed"), fee_era(F.col(PICKUP), settings.fee_start).alias("era"),
        scaled_units(F.col("fare_amount")).alias("fare"), raw_duration().alias("minutes"),
    )
    sums = enrich_zones(trips, zones).where(F.col("pickup_borough") == settings.focus_borough).groupBy("failed", "era").agg(
        F.count("*").alias("trips"), F.sum("fare").alias("fare"), F.count("fare").alias("fares"), F.sum("minutes").alias("minutes"), F.count("minutes").alias("timed")
    )
    names = ["none", *(name for name, _ in silver_rules())]
    every = F.array(*map(F.lit, names))
    sums = sums.withColumn("omitted_rule", F.explode(F.when(F.col("failed").isNull(), every).otherwise(F.array("failed"))))
    rules = bronze.sparkSession.createDataFrame([(n,) for n in names], "omitted_rule string")

    def total(column: str, era: str):
        return F.coalesce(F.sum(F.when(F.col("era") == era, F.col(column))), F.lit(0)).cast("double")

    eras = ("before", "after")
    metrics = [
        F.struct(F.lit("trips").alias("metric"), *(total("trips", e).alias(e) for e in eras)),
        F.struct(F.lit("avg_fare").alias("metric"), *(F.try_divide(total("fare", e), total("fares", e) * 100).alias(e) for e in eras)),
        F.struct(F.lit("avg_duration_min").alias("metric"), *(F.try_divide(total("minutes", e), total("timed", e)).alias(e) for e in eras)),
    ]
    rows = rules.join(sums, "omitted_rule", "left").groupBy("omitted_rule").agg(F.array(*metrics).alias("m")).select("omitted_rule", F.inline("m"))
    return rows.withColumn("pct_change", F.try_divide(F.col("after") - F.col("before"), F.col("before")) * 100)


def change_by_routes(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """The change of each metric's mean in the focus borough, split into other routes and changes on the same routes.

    A route is a pair of pickup and dropoff ids. What it adds to the change is
    its change in share times its mean, and its change in mean times its share,
    each taken halfway between the eras; so both parts add up to the whole.
    """
    long = F.array(*(F.struct(F.lit(name).alias("metric"), scaled_units(F.col(name), scale).alias("units"), F.lit(10.0**scale).alias("one")) for name, scale in METRICS.items()))
    trips = silver.where(F.col("pickup_borough") == focus_borough)
    routes = trips.select("pickup_location_id", "dropoff_location_id", "congestion_era", F.inline(long)).where("units is not null")

    def of(era: str, value):
        return F.sum(F.when(F.col("congestion_era") == era, value))

    routes = routes.groupBy("metric", "pickup_location_id", "dropoff_location_id").agg(
        *(F.coalesce(of(e, F.lit(1)), F.lit(0)).alias(f"n_{e}") for e in ("before", "after")),
        *((of(e, F.col("units")) / F.first("one")).alias(f"sum_{e}") for e in ("before", "after")),
    )
    totals = routes.groupBy("metric").agg(*(F.sum(f"{c}_{e}").alias(f"all_{c}_{e}") for c in ("n", "sum") for e in ("before", "after")))
    b, a = ({"mean": F.try_divide(f"sum_{e}", f"n_{e}"), "share": F.try_divide(f"n_{e}", f"all_n_{e}")} for e in ("before", "after"))
    mean_b, mean_a = F.coalesce(b["mean"], a["mean"]), F.coalesce(a["mean"], b["mean"])
    effects = routes.join(F.broadcast(totals), "metric").groupBy("metric").agg(  # totals: one row per metric
        F.first(F.try_divide("all_sum_before", "all_n_before")).alias("mean_before"), F.first(F.try_divide("all_sum_after", "all_n_after")).alias("mean_after"),
        F.sum((a["share"] - b["share"]) * (mean_a + mean_b) / 2).alias("route_mix_effect"), F.sum((mean_a - mean_b) * (a["share"] + b["share"]) / 2).alias("same_route_effect"),
    )
    metrics = silver.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    return metrics.join(effects, "metric", "left")
