"""What changed since an earlier load: files, single trips, and published Gold figures.

Publishers reissue monthly files. These comparisons show which months moved,
which trips were added or withdrawn, and how far the published numbers shifted.
Each is one aggregation over both loads together.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.aggregates import together_by

#: Key columns of each Gold table; its other columns are measures.
GOLD_KEYS = {
    "gold_congestion_impact": ("congestion_era",),
    "gold_demand_by_hour": ("pickup_hour", "congestion_era"),
    "gold_revenue_by_borough": ("pickup_borough", "congestion_era"),
    "gold_top_routes": ("pickup_zone", "dropoff_zone"),
}

#: Columns that a corrected trip shares with the record that it corrects.
SAME_TRIP = ("_source_file", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")


def _both(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of both loads; `now` is true for those of the current one."""
    return previous.withColumn("now", F.lit(False)).unionByName(current.withColumn("now", F.lit(True)))


def file_count_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Bronze rows per source file in two loads, and whether the file is new, gone, changed or the same.

    Only counts are compared: a file reissued with as many rows is 'same'.
    """
    before, now = F.col("previous_rows"), F.col("current_rows")
    status = F.when(before == 0, "new").when(now == 0, "gone").when(before != now, "changed").otherwise("same")
    counts = _both(previous.select("_source_file"), current.select("_source_file")).groupBy("_source_file").agg(
        F.count_if(~F.col("now")).alias("previous_rows"), F.count_if("now").alias("current_rows")
    )
    return counts.select("_source_file", before, now, (now - before).alias("row_change"), status.alias("status"))


def republished_trips(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Trips whose number of copies differs between two loads, in the files that both hold.

    Trips are equal when all columns but the load time are; NULLs equal each
    other. A corrected trip appears twice: old values withdrawn, new ones added.
    """
    columns = [c for c in current.columns if c != "_ingested_at"]
    # as many rows as there are files; known names let the scans skip all other files before anything is shuffled
    shared = file_count_drift(previous, current).where("previous_rows > 0 and current_rows > 0").collect()
    names = [r._source_file for r in shared]
    rows = _both(*(load.select(*columns).where(F.col("_source_file").isin(names)) for load in (previous, current)))
    rows = together_by(rows, sum(r.previous_rows + r.current_rows for r in shared), [c for c in SAME_TRIP if c in columns])
    copies = rows.groupBy(*columns).agg(F.count_if(~F.col("now")).alias("copies_before"), F.count_if("now").alias("copies_now"))
    change = F.when(F.col("copies_now") > F.col("copies_before"), "added").otherwise("withdrawn")
    return copies.where("copies_now != copies_before").select(change.alias("change"), "copies_before", "copies_now", *columns)


def corrected_trips(republished: DataFrame) -> DataFrame:
    """Withdrawn trips paired with the added ones that correct them, from the rows of republished_trips.

    Both are trips of one file with the same vendor, times and places. Among
    several of these, the withdrawn and the added ones are each ordered by their
    total, then by their other columns, and pair up in this order; a trip left
    over on one side has no pair.
    """
    columns = [c for c in republished.columns if c not in ("change", "copies_before", "copies_now")]
    values = [c for c in columns if c not in SAME_TRIP]
    order = ["total_amount", *(c for c in values if c != "total_amount")]
    copies = F.sequence(F.lit(1), F.abs(F.col("copies_now") - F.col("copies_before")))
    # republished_trips() has dealt the rows by the trip, a fixed number to each task; the steps below keep that
    trips = republished.select(*SAME_TRIP, "change", F.struct(*values).alias("values"), F.explode(copies).alias("copy"))
    place = F.row_number().over(Window.partitionBy(*SAME_TRIP, "change").orderBy(*(F.col(f"values.{c}").asc_nulls_first() for c in order)))

    def side(change: str) -> Column:
        return F.first(F.when(F.col("change") == change, F.col("values")), ignorenulls=True)

    pairs = trips.withColumn("place", place).groupBy(*SAME_TRIP, "place").agg(side("withdrawn").alias("old"), side("added").alias("new"))
    changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values)))
    return pairs.where("old is not null and new is not null").select(
        *SAME_TRIP, changed.alias("changed_columns"), F.col("old.total_amount").alias("total_before"), F.col("new.total_amount").alias("total_now")
    )


def _figures(name: str, table: DataFrame) -> DataFrame:
    """A Gold table in long form: table_name, key_1, key_2, measure, value."""
    keys = [F.col(c).cast("string") for c in GOLD_KEYS[name]] + [F.lit(None).cast("string")]
    measures = [c for c in table.columns if c not in GOLD_KEYS[name]]
    pairs = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures))
    return table.select(F.lit(name).alias("table_name"), keys[0].alias("key_1"), keys[1].alias("key_2"), F.inline(pairs))


def gold_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every figure of the four Gold tables: table_name, key_1, key_2, measure and value."""
    return reduce(DataFrame.unionByName, (_figures(name, tables[name]) for name in GOLD_KEYS))


def gold_revisions(earlier: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """Every published figure of two sets of Gold tables, with its change.

    A value is NULL where that side lacks the group, and so is the change.
    """
    def value(side: Column) -> Column:
        return F.max(F.when(side, F.col("value")))

    figures = _both(gold_figures(earlier), gold_figures(current)).groupBy("table_name", "key_1", "key_2", "measure")
    compared = figures.agg(value(~F.col("now")).alias("earlier_value"), value(F.col("now")).alias("current_value"))
    return compared.withColumn("change", F.col("current_value") - F.col("earlier_value"))


# Check SQL for the file counts, over the source tables.
FILE_COUNT_DRIFT_SQL = """
WITH counted AS (
    SELECT COALESCE(p.f, c.f) AS _source_file, COALESCE(p.n, 0) AS previous_rows, COALESCE(c.n, 0) AS current_rows
    FROM (SELECT _source_file AS f, COUNT(*) AS n FROM bronze_previous GROUP BY 1) p
    FULL JOIN (SELECT source_file AS f, COUNT(*) AS n
               FROM (SELECT source_file FROM yellow_trips_legacy UNION ALL SELECT source_file FROM yellow_trips) GROUP BY 1) c
    ON p.f = c.f)
SELECT *, current_rows - previous_rows AS row_change,
       CASE WHEN previous_rows = 0 THEN 'new' WHEN current_rows = 0 THEN 'gone'
            WHEN previous_rows = current_rows THEN 'same' ELSE 'changed' END AS status
FROM counted"""
