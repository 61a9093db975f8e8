"""Reports on the headline table: before/after change, long-form listing and route labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import round_ratio, scaled_units

# Headline measures of the congestion-impact table, in listing order.
HEADLINE_MEASURES = ("trips", "avg_fare", "avg_tip", "avg_distance", "avg_duration_min", "avg_congestion_fee")

# Measures compared before and after, with the decimals they are published with.
CHANGE_MEASURES = (("trips", 0), ("avg_fare", 2), ("avg_duration_min", 1))


def era_change(impact: DataFrame) -> DataFrame:
    """Percentage change from 'before' to 'after' of the published (rounded) values.

    One row per measure, always three.  The change is computed exactly on the
    published decimals and rounded half away from zero to one decimal; it is
    NULL when an era is missing or the 'before' value is 0.
    """

    def pick(measure: str, era: str):
        return F.max(F.when(F.col("congestion_era") == era, F.col(measure).cast("double")))

    wide = impact.agg(*[pick(m, e).alias(f"{m}__{e}") for m, _ in CHANGE_MEASURES for e in ("before", "after")])
    rows = []
    for m, digits in CHANGE_MEASURES:
        b, a = F.col(f"{m}__before"), F.col(f"{m}__after")
        bu, au = scaled_units(b, digits), scaled_units(a, digits)
        rows.append(
            F.struct(
                F.lit(m).alias("metric"),
                b.alias("before"),
                a.alias("after"),
                round_ratio(au - bu, bu, 1, shift=2).alias("pct_change"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def headline(impact: DataFrame) -> DataFrame:
    """Every headline measure of every era present, in long form ('after' first)."""
    entries = [
        F.struct(F.lit(i).alias("_i"), F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for i, m in enumerate(HEADLINE_MEASURES)
    ]
    long = impact.select("congestion_era", F.inline(F.array(*entries)))
    return long.orderBy("congestion_era", "_i").select("congestion_era", "measure", "value")


def route_labels(top_routes: DataFrame) -> DataFrame:
    """The top-routes table with the labels a dashboard shows."""
    return top_routes.select(
        F.col("pickup_zone").alias("From"),
        F.col("dropoff_zone").alias("To"),
        F.col("trips").alias("Trips"),
        F.col("avg_fare").alias("Avg fare ($)"),
    )


def _impact_sql(select: str) -> str:
    from tripflow.plans.gold import CONGESTION_IMPACT_SQL

    return f"WITH impact AS ({CONGESTION_IMPACT_SQL.strip()})\n{select}"


# Check SQL for the headline listing and the before/after change.
HEADLINE_SQL = _impact_sql("""
SELECT congestion_era, measure, value FROM (
    SELECT congestion_era, 1 AS i, 'trips' AS measure, CAST(trips AS DOUBLE) AS value FROM impact
    UNION ALL SELECT congestion_era, 2, 'avg_fare', avg_fare FROM impact
    UNION ALL SELECT congestion_era, 3, 'avg_tip', avg_tip FROM impact
    UNION ALL SELECT congestion_era, 4, 'avg_distance', avg_distance FROM impact
    UNION ALL SELECT congestion_era, 5, 'avg_duration_min', avg_duration_min FROM impact
    UNION ALL SELECT congestion_era, 6, 'avg_congestion_fee', avg_congestion_fee FROM impact
) ORDER BY congestion_era, i""")


def _change_sql() -> str:
    from tripflow.functions import sqltext as sql

    parts = []
    for m, digits in CHANGE_MEASURES:
        b = f"(SELECT CAST({m} AS DOUBLE) FROM impact WHERE congestion_era = 'before')"
        a = f"(SELECT CAST({m} AS DOUBLE) FROM impact WHERE congestion_era = 'after')"
        bu, au = sql.units(b, digits), sql.units(a, digits)
        parts.append(f"SELECT '{m}' AS metric, {b} AS before, {a} AS after, {sql.ratio(f'{au} - {bu}', bu, 1, 2)} AS pct_change")
    return _impact_sql("\nUNION ALL\n".join(parts))


ERA_CHANGE_SQL = _change_sql()
