"""Silver: valid trips, standardised, derived and enriched with zone names.

The plan is filter -> project -> two broadcast joins; it needs no shuffle, so
it scales with the number of input splits.  Rejected rows can be kept in a
quarantine table and counted per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.enrich import enrich_zones
from tripflow.operators.rules import failed_rule_names, passes, silver_rules, standardise, valid_trips
from tripflow.settings import DEFAULT, Settings
from tripflow.sources.layers import Lakehouse

SILVER = "silver"
QUARANTINE = "silver_quarantine"


def silver_frame(bronze: DataFrame, zones: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bronze -> Silver as one lazy plan."""
    return enrich_zones(standardise(valid_trips(bronze), settings.fee_start), zones)


def unfiltered_silver_shape(bronze: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every Bronze row renamed and derived like Silver, with no row removed and no zone join."""
    return standardise(bronze, settings.fee_start)


def build_silver(lake: Lakehouse, zones: DataFrame, settings: Settings = DEFAULT) -> int:
    """Replace stored Silver from stored Bronze; returns rows written."""
    return lake.overwrite(SILVER, silver_frame(lake.read("bronze"), zones, settings))


def quarantine_frame(bronze: DataFrame) -> DataFrame:
    """Bronze rows failing at least one rule, with the names of the rules they fail."""
    tagged = bronze.select(
        "_source_file",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        failed_rule_names().alias("failed_rules"),
    )
    return tagged.filter(F.size("failed_rules") > 0)


def build_quarantine(lake: Lakehouse) -> int:
    """Write the quarantine table beside Silver; returns rows written."""
    return lake.overwrite(QUARANTINE, quarantine_frame(lake.read("bronze")))


def rejects_by_rule(bronze: DataFrame) -> DataFrame:
    """Per rule: rows failing it, and rows failing it and no other (one pass over Bronze)."""
    rules = silver_rules()
    fails = [(~passes(c)) for _, c in rules]
    n_failed = sum((f.cast("int") for f in fails), F.lit(0))
    aggs = []
    for (name, _), f in zip(rules, fails):
        aggs.append(F.count_if(f).alias(f"{name}__all"))
        aggs.append(F.count_if(f & (n_failed == 1)).alias(f"{name}__sole"))
    one_row = bronze.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("rule"),
            F.col(f"{name}__all").cast("long").alias("failed_rows"),
            F.col(f"{name}__sole").cast("long").alias("sole_failed_rows"),
        )
        for name, _ in rules
    ]
    return one_row.select(F.inline(F.array(*entries)))
