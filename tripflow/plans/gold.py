"""Gold: the four published tables, aggregated from Silver.

Each is a hash aggregation (partial aggregation before the shuffle, so the
skew towards one busy zone is absorbed map-side) to at most a few dozen
rows.  Means are exact on the two-decimal amounts and rounded half away from
zero; ties in rankings are broken by the group keys so that results never
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import sqltext as sql
from tripflow.functions.numeric import exact_mean, exact_sum, round_ratio, scaled_units
from tripflow.operators.aggregates import top_k
from tripflow.settings import DEFAULT, Settings
from tripflow.sources.layers import Lakehouse

GOLD_TABLES = (
    "gold_congestion_impact",
    "gold_demand_by_hour",
    "gold_revenue_by_borough",
    "gold_top_routes",
)


def _trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def gold_order(name: str) -> list[Column]:
    """The published row order of each Gold table."""
    return {
        "gold_congestion_impact": [F.col("congestion_era").asc()],
        "gold_demand_by_hour": [F.col("pickup_hour").asc(), F.col("congestion_era").asc()],
        "gold_revenue_by_borough": [
            F.col("total_revenue").desc(),
            F.col("pickup_borough").asc(),
            F.col("congestion_era").asc(),
        ],
        "gold_top_routes": [F.col("trips").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc()],
    }[name]


def congestion_impact(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Focus-borough pickups per fee era: trips and rounded means."""
    return (
        silver.filter(F.col("pickup_borough") == F.lit(focus_borough))
        .groupBy("congestion_era")
        .agg(
            _trips(),
            exact_mean(F.col("fare_amount"), 2).alias("avg_fare"),
            exact_mean(F.col("tip_amount"), 2).alias("avg_tip"),
            exact_mean(F.col("trip_distance"), 2).alias("avg_distance"),
            exact_mean(F.col("trip_duration_min"), 1, scale=0).alias("avg_duration_min"),
            exact_mean(F.col("cbd_congestion_fee"), 3).alias("avg_congestion_fee"),
        )
        .orderBy(*gold_order("gold_congestion_impact"))
    )


def demand_by_hour(silver: DataFrame) -> DataFrame:
    """All valid trips per pickup hour and era, with the rounded mean fare."""
    return (
        silver.groupBy("pickup_hour", "congestion_era")
        .agg(_trips(), exact_mean(F.col("fare_amount"), 2).alias("avg_fare"))
        .orderBy(*gold_order("gold_demand_by_hour"))
    )


def revenue_by_borough(silver: DataFrame) -> DataFrame:
    """Revenue per known pickup borough (exact text) and era."""
    return (
        silver.filter(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough", "congestion_era")
        .agg(
            _trips(),
            exact_sum(F.col("total_amount")).alias("total_revenue"),
            exact_mean(F.col("total_amount"), 2).alias("avg_revenue_per_trip"),
        )
        .orderBy(*gold_order("gold_revenue_by_borough"))
    )


def top_routes(silver: DataFrame, k: int = DEFAULT.top_routes) -> DataFrame:
    """The k busiest directed routes between named zones, ties by zone names."""
    routes = (
        silver.filter(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(_trips(), exact_mean(F.col("fare_amount"), 2).alias("avg_fare"))
    )
    return top_k(routes, k, gold_order("gold_top_routes"))


def gold_frame(silver: DataFrame, name: str, settings: Settings = DEFAULT) -> DataFrame:
    """One Gold table over Silver."""
    builders = {
        "gold_congestion_impact": lambda: congestion_impact(silver, settings.focus_borough),
        "gold_demand_by_hour": lambda: demand_by_hour(silver),
        "gold_revenue_by_borough": lambda: revenue_by_borough(silver),
        "gold_top_routes": lambda: top_routes(silver, settings.top_routes),
    }
    return builders[name]()


def gold_frames(silver: DataFrame, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """All four Gold tables over Silver."""
    return {name: gold_frame(silver, name, settings) for name in GOLD_TABLES}


def write_gold(lake: Lakehouse, name: str, df: DataFrame) -> int:
    """Replace one stored Gold table; Gold is bounded, so it is written as one file."""
    return lake.overwrite(lake.gold_table(name), df, single_file=True)


def read_gold(lake: Lakehouse, name: str) -> DataFrame:
    """A stored Gold table in its published order."""
    return lake.read(lake.gold_table(name)).orderBy(*gold_order(name))


# Measures kept in the Gold cube: (column, decimals of the input values).
CUBE_MEASURES = (
    ("fare_amount", 2),
    ("tip_amount", 2),
    ("trip_distance", 2),
    ("trip_duration_min", 0),
    ("cbd_congestion_fee", 2),
    ("total_amount", 2),
)
CUBE_KEYS = ("pickup_borough", "pickup_hour", "pickup_zone", "dropoff_zone", "congestion_era")
# The grouping sets the four Gold tables are derived from.
CUBE_SETS = {
    "borough": ("pickup_borough", "congestion_era"),
    "hour": ("pickup_hour", "congestion_era"),
    "route": ("pickup_zone", "dropoff_zone"),
}


def cube_set_id(name: str) -> int:
    """grouping_id() of a grouping set: one bit per key of CUBE_KEYS, set when the key is absent."""
    present = CUBE_SETS[name]
    n = len(CUBE_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(CUBE_KEYS) if k not in present)


def gold_cube(silver: DataFrame) -> DataFrame:
    """Silver summed once, per borough and era, per hour and era, and per route.

    One scan and one aggregation with three grouping sets: every task combines
    its rows map-side into at most a few thousand groups per set, so the
    shuffle stays small however many trips there are and however skewed the
    zones are.  Each measure keeps an exact integer sum of units and a count
    of non-NULL values, so every Gold mean and total is derived exactly.  The
    result is bounded by boroughs x 2 + 48 + zones x zones rows.
    """
    # units are taken before the grouping sets repeat every row, so once per trip
    units = silver.select(*CUBE_KEYS, *[scaled_units(F.col(col), scale).alias(col) for col, scale in CUBE_MEASURES])
    aggs = [F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("trips")]
    for col, _ in CUBE_MEASURES:
        aggs += [F.sum(col).alias(f"{col}__sum"), F.count(col).alias(f"{col}__n")]
    sets = [list(keys) for keys in CUBE_SETS.values()]
    return units.groupingSets(sets, *CUBE_KEYS).agg(*aggs)


def _cube_mean(col: str, digits: int) -> Column:
    scale = dict(CUBE_MEASURES)[col]
    return round_ratio(F.sum(f"{col}__sum"), F.sum(f"{col}__n"), digits, shift=-scale)


def gold_frames_from_cube(cube: DataFrame, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The four Gold tables from the cube; equal to ``gold_frames`` over the same Silver."""
    trips = F.sum("trips").cast("long").alias("trips")
    by_borough = cube.filter(F.col("_set") == cube_set_id("borough"))
    by_hour = cube.filter(F.col("_set") == cube_set_id("hour"))
    by_route = cube.filter(F.col("_set") == cube_set_id("route"))
    impact = (
        by_borough.filter(F.col("pickup_borough") == F.lit(settings.focus_borough))
        .groupBy("congestion_era")
        .agg(
            trips,
            _cube_mean("fare_amount", 2).alias("avg_fare"),
            _cube_mean("tip_amount", 2).alias("avg_tip"),
            _cube_mean("trip_distance", 2).alias("avg_distance"),
            _cube_mean("trip_duration_min", 1).alias("avg_duration_min"),
            _cube_mean("cbd_congestion_fee", 3).alias("avg_congestion_fee"),
        )
        .orderBy(*gold_order("gold_congestion_impact"))
    )
    demand = (
        by_hour.groupBy("pickup_hour", "congestion_era")
        .agg(trips, _cube_mean("fare_amount", 2).alias("avg_fare"))
        .orderBy(*gold_order("gold_demand_by_hour"))
    )
    revenue = (
        by_borough.filter(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_borough", "congestion_era")
        .agg(
            trips,
            (F.sum("total_amount__sum").cast("double") / F.lit(100.0)).alias("total_revenue"),
            _cube_mean("total_amount", 2).alias("avg_revenue_per_trip"),
        )
        .orderBy(*gold_order("gold_revenue_by_borough"))
    )
    routes = (
        by_route.filter(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(trips, _cube_mean("fare_amount", 2).alias("avg_fare"))
    )
    return {
        "gold_congestion_impact": impact,
        "gold_demand_by_hour": demand,
        "gold_revenue_by_borough": revenue,
        "gold_top_routes": top_k(routes, settings.top_routes, gold_order("gold_top_routes")),
    }


def build_gold(lake: Lakehouse, settings: Settings = DEFAULT) -> dict[str, int]:
    """Write the four Gold tables from stored Silver in one pass; returns rows per table.

    Silver is read once into the Gold cube, which is stored beside Gold (this
    also cuts the lineage); the four tables are then derived from the cube.
    """
    from tripflow.plans.parallel import run_together

    lake.overwrite("gold_cube", gold_cube(lake.read("silver")))
    cube = lake.read("gold_cube")
    frames = gold_frames_from_cube(cube, settings)
    return run_together({name: (lambda n=name, df=df: write_gold(lake, n, df)) for name, df in frames.items()})


# Check SQL for each Gold table, over Silver.
CONGESTION_IMPACT_SQL = f"""
SELECT congestion_era, COUNT(*) AS trips,
       {sql.mean('fare_amount', 2)} AS avg_fare,
       {sql.mean('tip_amount', 2)} AS avg_tip,
       {sql.mean('trip_distance', 2)} AS avg_distance,
       {sql.mean('trip_duration_min', 1, 0)} AS avg_duration_min,
       {sql.mean('cbd_congestion_fee', 3)} AS avg_congestion_fee
FROM silver WHERE pickup_borough = 'Manhattan'
GROUP BY congestion_era ORDER BY congestion_era"""

DEMAND_BY_HOUR_SQL = f"""
SELECT pickup_hour, congestion_era, COUNT(*) AS trips, {sql.mean('fare_amount', 2)} AS avg_fare
FROM silver GROUP BY pickup_hour, congestion_era ORDER BY pickup_hour, congestion_era"""

REVENUE_BY_BOROUGH_SQL = f"""
SELECT pickup_borough, congestion_era, COUNT(*) AS trips,
       {sql.total('total_amount')} AS total_revenue,
       {sql.mean('total_amount', 2)} AS avg_revenue_per_trip
FROM silver WHERE pickup_borough IS NOT NULL
GROUP BY pickup_borough, congestion_era
ORDER BY total_revenue DESC, pickup_borough, congestion_era"""

TOP_ROUTES_SQL = f"""
SELECT pickup_zone, dropoff_zone, COUNT(*) AS trips, {sql.mean('fare_amount', 2)} AS avg_fare
FROM silver WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone
ORDER BY trips DESC, pickup_zone, dropoff_zone LIMIT 20"""

_GOLD_SQL = {
    "gold_congestion_impact": CONGESTION_IMPACT_SQL,
    "gold_demand_by_hour": DEMAND_BY_HOUR_SQL,
    "gold_revenue_by_borough": REVENUE_BY_BOROUGH_SQL,
    "gold_top_routes": TOP_ROUTES_SQL,
}

# Check SQL: rows of each Gold table.
GOLD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({q.strip()})) AS rows" for name, q in _GOLD_SQL.items()
)


# Check SQL: rows of every stored layer table.
LAYER_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, (SELECT COUNT(*) FROM ({q.strip()})) AS row_count"
    for name, q in {"bronze": "FROM bronze", "silver": "FROM silver", **_GOLD_SQL}.items()
)
