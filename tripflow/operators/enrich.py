"""Zone enrichment: the lookup joined in two roles, pickup and dropoff.

The lookup is a dimension of a few hundred rows that does not grow with the
trips, so it is broadcast - but only after its size has been checked; a
lookup over the limit falls back to a shuffled join.  Both roles reuse the
same broadcast.  The join is a left join: an unmatched id keeps the trip with
NULL names, and an id listed k times yields k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """df marked for broadcast when it has at most max_rows rows, else unchanged."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def enrich_zones(trips: DataFrame, zones: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add pickup_zone, pickup_borough, dropoff_zone, dropoff_borough; trip columns keep their order."""
    lookup = bounded_broadcast(zones.select("LocationID", "Zone", "Borough"), max_rows)
    pu = lookup.select(
        F.col("LocationID").alias("_pu_id"), F.col("Zone").alias("pickup_zone"), F.col("Borough").alias("pickup_borough")
    )
    do = lookup.select(
        F.col("LocationID").alias("_do_id"), F.col("Zone").alias("dropoff_zone"), F.col("Borough").alias("dropoff_borough")
    )
    out = trips.join(pu, trips["pickup_location_id"] == pu["_pu_id"], "left")
    out = out.join(do, out["dropoff_location_id"] == do["_do_id"], "left")
    return out.select(*trips.columns, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")
