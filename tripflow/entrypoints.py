"""Jobs over a folder of source tables, one function of (spark, folder) each.

`folder` holds the trip tables, the zone lookup and the raw-folder listing
(see ``tripflow.sources.tables``).  Layer jobs write into a fresh lakehouse
under the session's shared work folder (``spark.checkpoint.dir``) and return
what they stored; analytic jobs run Bronze -> Silver -> result as one lazy
plan, so Catalyst prunes columns and pushes filters down to the trip scans.
Every job reads the whole tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.quality import report, silver_rule_checks
from tripflow.operators.rules import standardise, valid_trips
from tripflow.plans import analyses as A
from tripflow.plans import attribution as AT
from tripflow.plans import checks as C
from tripflow.plans import effects as EF
from tripflow.plans import gold as G
from tripflow.plans import profiles as P
from tripflow.plans import reports as R
from tripflow.plans import revisions as V
from tripflow.plans import summaries as SM
from tripflow.plans.bronze import append_file, bronze_frame, ingest_bronze, raw_folder_frames
from tripflow.plans.incremental import refresh_gold
from tripflow.plans.occupancy import trips_under_way as occupancy
from tripflow.plans.silver import (
    build_quarantine,
    build_silver,
    rejects_by_rule,
    silver_frame,
    unfiltered_silver_shape,
)
from tripflow.settings import DEFAULT, Settings
from tripflow.sources import snapshot as S
from tripflow.sources.layers import Lakehouse
from tripflow.sources.raw import discover, discovered_names, folder_listing
from tripflow.sources.tables import SourceTables
from tripflow.sources.zones import read_zone_csv

# ---------------------------------------------------------------- building blocks


def sources(spark: SparkSession, folder: str) -> SourceTables:
    """The source tables held in `folder`."""
    return SourceTables(spark, folder)


def raw_frames_of(src: SourceTables, settings: Settings = DEFAULT) -> list[DataFrame]:
    """All trip rows; raises when the listing has no file that a load takes."""
    discovered_names(src.listing(), settings.raw_pattern)
    return src.raw_frames()


def bronze_of(src: SourceTables, settings: Settings = DEFAULT, ingested_at: str | None = None) -> DataFrame:
    """Bronze over the discovered raw files, as a lazy plan."""
    return bronze_frame(raw_frames_of(src, settings), "source_file", ingested_at)


def silver_of(src: SourceTables, settings: Settings = DEFAULT) -> DataFrame:
    """Silver over the discovered raw files, as a lazy plan."""
    return silver_frame(bronze_of(src, settings), src.zones(), settings)


def built_lakehouse(spark: SparkSession, folder: str, settings: Settings = DEFAULT, gold: bool = True) -> Lakehouse:
    """A fresh lakehouse with Bronze, Silver and (optionally) Gold stored from all raw rows."""
    src = sources(spark, folder)
    lake = Lakehouse.fresh(spark, settings.table_format)
    ingest_bronze(lake, raw_frames_of(src, settings))
    build_silver(lake, src.zones(), settings)
    if gold:
        G.build_gold(lake, settings)
    return lake


def lakehouse_of(spark: SparkSession, folder: str, root: str | None, gold: bool = True) -> Lakehouse:
    """The stored lakehouse at `root`, or a fresh one built from the source tables when none is given."""
    return Lakehouse(spark, root) if root else built_lakehouse(spark, folder, gold=gold)


def bronze_lakehouse(spark: SparkSession, folder: str, root: str | None) -> Lakehouse:
    """The stored lakehouse at `root`, or a fresh one with Bronze only."""
    if root:
        return Lakehouse(spark, root)
    lake = Lakehouse.fresh(spark)
    ingest_bronze(lake, raw_frames_of(sources(spark, folder)))
    return lake


def _stored_gold(spark: SparkSession, folder: str, name: str, settings: Settings = DEFAULT) -> DataFrame:
    """Compute one Gold table from raw rows, store it, and return the stored table."""
    src = sources(spark, folder)
    lake = Lakehouse.fresh(spark, settings.table_format)
    G.write_gold(lake, name, G.gold_frame(silver_of(src, settings), name, settings))
    return G.read_gold(lake, name)


# ---------------------------------------------------------------- raw files and Bronze


def raw_file_discovery(spark: SparkSession, folder: str, pattern: str = DEFAULT.raw_pattern) -> DataFrame:
    """Files a load takes from the raw folder's listing, numbered in name order."""
    return discover(sources(spark, folder).listing(), pattern)


def raw_trips_read(spark: SparkSession, folder: str, file_name: str = "yellow_tripdata_2024-12.parquet") -> DataFrame:
    """One monthly raw file with its own columns and types, uncleaned."""
    return sources(spark, folder).raw_file(file_name)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Full Bronze load of every discovered raw file; returns the stored Bronze."""
    src = sources(spark, folder)
    lake = Lakehouse.fresh(spark)
    ingest_bronze(lake, raw_frames_of(src))
    return lake.read("bronze")


def bronze_append_month(spark: SparkSession, folder: str, file_name: str = "yellow_tripdata_2025-01.parquet") -> DataFrame:
    """Bronze of the 2024 files, then one new monthly file appended with schema widening."""
    src = sources(spark, folder)
    lake = Lakehouse.fresh(spark)
    legacy = src.table("yellow_trips_legacy")
    ingest_bronze(lake, [legacy])
    new = [df.filter(F.col("source_file") == file_name) for df in src.raw_frames()]
    holder = next((df for df in new if not df.select(F.lit(1)).isEmpty()), new[-1])
    append_file(lake, holder)
    return lake.read("bronze")


def layer_read(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored layers, of the lakehouse at `root` or a fresh one, exposed as views; each view's name and row count."""
    lake = lakehouse_of(spark, folder, root)
    tables = {"bronze": "bronze", "silver": "silver"}
    tables.update({name: lake.gold_table(name) for name in G.GOLD_TABLES})
    frames = lake.views(**tables)
    counts = None
    for view in frames:
        c = spark.sql(f"SELECT '{view}' AS view_name, COUNT(*) AS row_count FROM {view}")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def layer_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stored Silver twice (a changed schema, then the full table) and show the result.

    The second replace proves data and schema are both replaced; a write that
    fails part-way keeps the previous table (see the tests).
    """
    src = sources(spark, folder)
    lake = Lakehouse.fresh(spark)
    silver = silver_of(src)
    lake.overwrite("silver", silver.select("congestion_era", "_source_file"))
    lake.overwrite("silver", silver)
    return lake.read("silver")


def profile_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Trip rows of each discovered raw file, 0 for a file without trips."""
    src = sources(spark, folder)
    return P.rows_per_raw_file(discover(src.listing(), DEFAULT.raw_pattern), src.raw_frames())


def profile_raw_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw file's columns and types, flagging columns that differ between files."""
    return P.raw_schemas(spark, P.file_schemas(sources(spark, folder).raw_frames()))


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: missing required columns, columns whose type changes, and whether it can be merged."""
    return P.raw_schema_check(spark, P.file_schemas(sources(spark, folder).raw_frames()))


def profile_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows per source file."""
    return P.rows_per_file(bronze_of(sources(spark, folder)))


def profile_nulls_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file, Bronze rows with and without the fee value."""
    return P.nulls_per_file(bronze_of(sources(spark, folder)))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, non-NULL and exact distinct counts of every Bronze column."""
    return P.column_profile(bronze_of(sources(spark, folder)))


def file_reconciliation(spark: SparkSession, folder: str, max_removed_share: float = DEFAULT.max_removed_share) -> DataFrame:
    """Per source file, Bronze rows, rows passing every Silver rule, the removed share, and whether it is over the limit."""
    return P.file_reconciliation(bronze_of(sources(spark, folder)), max_removed_share)


def late_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file, pickups before, in and after the file's month, and rows whose era differs from it."""
    return P.late_rows_by_file(bronze_of(sources(spark, folder)))


def duplicate_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file, rows published more than once."""
    return P.duplicate_trip_report(bronze_of(sources(spark, folder)))


def zone_lookup_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone id, problems of the lookup that change joins."""
    return P.zone_lookup_quality(sources(spark, folder).zones())


def unmatched_zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids used by valid trips that the lookup lacks, per role."""
    src = sources(spark, folder)
    return P.unmatched_zone_report(valid_trips(bronze_of(src)), src.zones())


# ---------------------------------------------------------------- Silver


def silver_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Silver built from stored Bronze and stored; returns stored Silver.

    Works on the lakehouse at `root`, or on a fresh one whose Bronze it stores first.
    """
    if root is None:
        return built_lakehouse(spark, folder, gold=False).read("silver")
    lake = Lakehouse(spark, root)
    build_silver(lake, sources(spark, folder).zones())
    return lake.read("silver")


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Valid Bronze rows, renamed, with the fee defaulted and the metered minutes (no calendar or zones)."""
    src = sources(spark, folder)
    clean = standardise(valid_trips(bronze_of(src)), DEFAULT.fee_start)
    return clean.select(*clean.columns[: clean.columns.index("trip_duration_min") + 1])


def silver_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup time of each valid trip with its hour, weekday, month start and fee era."""
    src = sources(spark, folder)
    return standardise(valid_trips(bronze_of(src)), DEFAULT.fee_start).select(
        "pickup_datetime", "pickup_hour", "pickup_day_of_week", "pickup_month", "congestion_era"
    )


def silver_zone_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup and dropoff ids of each valid trip with the zone and borough names of both roles."""
    return silver_of(sources(spark, folder)).select(
        "pickup_location_id", "dropoff_location_id", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"
    )


def silver_rejects_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows failing each validity rule, alone and together with others."""
    return rejects_by_rule(bronze_of(sources(spark, folder)))


def silver_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rejected rows of stored Bronze with the rules they fail, written beside Silver."""
    lake = bronze_lakehouse(spark, folder, root)
    build_quarantine(lake)
    return lake.read("silver_quarantine")


# ---------------------------------------------------------------- Gold, snapshots and reports


def gold_congestion_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Focus-borough trips and rounded means before and after the fee start."""
    return _stored_gold(spark, folder, "gold_congestion_impact")


def gold_demand_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips and rounded mean fare per pickup hour and era."""
    return _stored_gold(spark, folder, "gold_demand_by_hour")


def gold_revenue_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Total and mean revenue per known pickup borough and era."""
    return _stored_gold(spark, folder, "gold_revenue_by_borough")


def gold_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest directed zone-name routes."""
    return _stored_gold(spark, folder, "gold_top_routes")


_COUNTS = T.StructType([T.StructField("table_name", T.StringType(), False), T.StructField("rows", T.LongType(), False)])


def gold_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the four Gold tables from stored Silver; rows written per table."""
    counts = G.build_gold(lakehouse_of(spark, folder, root, gold=False))
    return spark.createDataFrame(list(counts.items()), _COUNTS)


def _exported(spark: SparkSession, folder: str, root: str | None) -> tuple[Lakehouse, dict[str, int]]:
    lake = lakehouse_of(spark, folder, root)
    counts = {name: S.export_table(spark, lake.read(lake.gold_table(name)), lake.snapshot_dir, name) for name in G.GOLD_TABLES}
    return lake, counts


def gold_snapshot_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export each stored Gold table as one Parquet file; rows written per table."""
    _, counts = _exported(spark, folder, root)
    return spark.createDataFrame(list(counts.items()), _COUNTS)


def gold_snapshot_read(spark: SparkSession, folder: str, table_name: str = "gold_congestion_impact", root: str | None = None) -> DataFrame:
    """Read one exported snapshot file by table name; nothing is written if the lakehouse at `root` is given."""
    lake = Lakehouse(spark, root) if root else _exported(spark, folder, None)[0]
    return S.read_snapshot(spark, lake.snapshot_dir, table_name).orderBy(*G.gold_order(table_name))


_ROUNDTRIP = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("same_rows", T.BooleanType(), False),
    ]
)


def gold_snapshot_roundtrip(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export each stored Gold table and read the file back: rows written, rows read, same multiset."""
    lake, counts = _exported(spark, folder, root)
    rows = []
    for name in G.GOLD_TABLES:
        back = S.read_snapshot(spark, lake.snapshot_dir, name)
        a, b = S.multiset_difference(lake.read(lake.gold_table(name)), back)
        rows.append((name, counts[name], back.count(), a == 0 and b == 0))
    return spark.createDataFrame(rows, _ROUNDTRIP)


_DIFF = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rebuilt_only", T.LongType(), False),
        T.StructField("snapshot_only", T.LongType(), False),
        T.StructField("matches", T.BooleanType(), False),
    ]
)


def gold_snapshot_diff(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild Gold from the raw files and compare it with the exported snapshot.

    The snapshot is that of the lakehouse at `root`, or one exported for the
    comparison. Of the rebuilt layers only the small Gold cube is stored.
    """
    lake = Lakehouse(spark, root) if root else _exported(spark, folder, None)[0]
    rebuilt, rows = Lakehouse.fresh(spark), []
    rebuilt.overwrite("gold_cube", G.gold_cube(silver_of(sources(spark, folder))))
    for name, table in G.gold_frames_from_cube(rebuilt.read("gold_cube")).items():
        a, b = S.multiset_difference(table, S.read_snapshot(spark, lake.snapshot_dir, name))
        rows.append((name, a, b, a == 0 and b == 0))
    return spark.createDataFrame(rows, _DIFF)


def report_era_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage change of trips, mean fare and mean duration from before to after the fee start."""
    return R.era_change(gold_congestion_impact(spark, folder))


def report_headline(spark: SparkSession, folder: str) -> DataFrame:
    """The headline measures of both eras in long form."""
    return R.headline(gold_congestion_impact(spark, folder))


def report_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The top routes with the labels a dashboard shows."""
    return R.route_labels(gold_top_routes(spark, folder))


# ---------------------------------------------------------------- Silver profiles


def profile_trips_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per fee era."""
    return P.trips_by_era(silver_of(sources(spark, folder)))


def profile_top_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """The five pickup boroughs with most valid trips, unmatched as a group."""
    return P.top_boroughs(silver_of(sources(spark, folder)))


def profile_fee_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fee per valid trip in each era."""
    return P.fee_by_era(silver_of(sources(spark, folder)))


def profile_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare and distance of all valid trips."""
    return P.overall(silver_of(sources(spark, folder)))


# ---------------------------------------------------------------- checks


def checks_bronze(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The two Bronze checks on the lakehouse at `root`, or on a freshly stored Bronze."""
    src = sources(spark, folder)
    lake = Lakehouse(spark, root) if root else Lakehouse.fresh(spark)
    if not root:
        ingest_bronze(lake, raw_frames_of(src))
    return report(spark, C.check_bronze(lake, src.listing()))


def checks_silver(spark: SparkSession, folder: str, root: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The six Silver checks on the lakehouse at `root`, or on freshly stored Silver and Bronze."""
    return report(spark, C.check_silver(lakehouse_of(spark, folder, root, gold=False), settings))


def checks_gold(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The two Gold checks on the lakehouse at `root`, or on freshly stored Gold and Silver."""
    return report(spark, C.check_gold(lakehouse_of(spark, folder, root)))


def checks_silver_dirty(spark: SparkSession, folder: str) -> DataFrame:
    """The four Silver rule checks on unfiltered Bronze rows shaped like Silver."""
    return report(spark, silver_rule_checks(unfiltered_silver_shape(bronze_of(sources(spark, folder)))))


def quality_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """All ten checks on the lakehouse at `root`, or on freshly stored layers; blocks nothing."""
    src = sources(spark, folder)
    lake = lakehouse_of(spark, folder, root)
    return report(spark, C.quality_report(lake, src.listing()))


def refreshed(
    spark: SparkSession, folder: str, root: str | None, max_removed_share: float, raw_dir: str | None = None, zone_csv: str | None = None
) -> C.RefreshOutcome:
    """Refresh the lakehouse at `root`, or a fresh one, from monthly files and a zone CSV where given, else from the source tables."""
    src, settings = sources(spark, folder), Settings(max_removed_share=max_removed_share)
    lake = Lakehouse(spark, root) if root else Lakehouse.fresh(spark)
    frames = raw_folder_frames(spark, raw_dir, settings.raw_pattern) if raw_dir else raw_frames_of(src, settings)
    zones = read_zone_csv(spark, zone_csv) if zone_csv else src.zones()
    return C.gated_refresh(lake, frames, zones, folder_listing(spark, raw_dir) if raw_dir else src.listing(), settings)


def gated_refresh(
    spark: SparkSession, folder: str, root: str | None = None, max_removed_share: float = DEFAULT.max_removed_share,
    raw_dir: str | None = None, zone_csv: str | None = None,
) -> DataFrame:
    """Bronze, Silver and Gold written in order, each checked, stopping on a blocking failure; one row per check.

    Refreshes the lakehouse at `root`, or a fresh one.
    """
    return refreshed(spark, folder, root, max_removed_share, raw_dir, zone_csv).report(spark)


def gated_refresh_rows(
    spark: SparkSession, folder: str, root: str | None = None, max_removed_share: float = DEFAULT.max_removed_share,
    raw_dir: str | None = None, zone_csv: str | None = None,
) -> DataFrame:
    """The same refresh, returning the rows of Bronze, Silver and each Gold table that it stored, and their total."""
    return refreshed(spark, folder, root, max_removed_share, raw_dir, zone_csv).row_counts(spark)


def gated_refresh_blocked(spark: SparkSession, folder: str, max_removed_share: float = 0.05) -> DataFrame:
    """The gated refresh under a strict removed-share limit: Silver's reconciliation check blocks.

    Shows the gate at work on real data: Bronze and Silver are written and
    checked, the run stops after Silver, and no Gold table is written.
    """
    return refreshed(spark, folder, None, max_removed_share).report(spark)


def violation_count(
    spark: SparkSession, folder: str, condition: str = "fare_amount <= 0 OR total_amount <= 0", table: str = "bronze", root: str | None = None
) -> DataFrame:
    """Rows of a stored table, rows where the condition is TRUE, and whether there are none.

    `table` is 'bronze', 'silver' or a Gold table's name, in the lakehouse at
    `root` or in a fresh one with the layers that it needs.
    """
    if table not in C.STORED:
        raise ValueError(f"table must be one of {', '.join(C.STORED)}")
    lake = bronze_lakehouse(spark, folder, root) if table == "bronze" else lakehouse_of(spark, folder, root, gold=table != "silver")
    return C.violation_report(lake.read(C.STORED[table]), condition)


def layer_count_verification(spark: SparkSession, folder: str, expected: dict[str, int] | None = None, root: str | None = None) -> DataFrame:
    """Stored Bronze and Silver row counts against expected counts."""
    return C.layer_count_verification(lakehouse_of(spark, folder, root, gold=False), expected)


# ---------------------------------------------------------------- comparison with the previous load


def previous_lakehouse(spark: SparkSession, folder: str) -> Lakehouse:
    """A fresh lakehouse with the previous load's Bronze, and Silver and Gold built from it."""
    src = sources(spark, folder)
    lake = Lakehouse.fresh(spark)
    lake.overwrite("bronze", src.table("bronze_previous"))
    build_silver(lake, src.zones())
    G.build_gold(lake)
    return lake


def file_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows per source file in the previous load and in this one."""
    src = sources(spark, folder)
    return V.file_count_drift(src.table("bronze_previous"), bronze_of(src))


def republished_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips added or withdrawn since the previous load, in the files that both loads hold."""
    src = sources(spark, folder)
    return V.republished_trips(src.table("bronze_previous"), bronze_of(src))


def corrected_trip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Trips withdrawn since the previous load, each with the added trip that corrects it and the columns that changed."""
    return V.corrected_trips(republished_trips(spark, folder))


def gold_incremental_refresh(
    spark: SparkSession, folder: str, root: str, raw_dir: str, zone_csv: str | None = None, settings: Settings = DEFAULT
) -> DataFrame:
    """Bring the Gold of the lakehouse at `root` up to date, reading only monthly files in raw_dir that changed; its figures."""
    lake = Lakehouse(spark, root)
    refresh_gold(lake, raw_dir, read_zone_csv(spark, zone_csv) if zone_csv else sources(spark, folder).zones(), settings)
    return V.gold_figures({name: G.read_gold(lake, name) for name in G.GOLD_TABLES})


def gold_revisions(spark: SparkSession, folder: str, snapshot_dir: str | None = None) -> DataFrame:
    """Figures of today's Gold against an earlier exported snapshot, by default that of the previous load."""
    if snapshot_dir is None:
        earlier = previous_lakehouse(spark, folder)
        snapshot_dir = earlier.snapshot_dir
        for name in G.GOLD_TABLES:
            S.export_table(spark, G.read_gold(earlier, name), snapshot_dir, name)
    lake = built_lakehouse(spark, folder)
    return V.gold_revisions(
        {name: S.read_snapshot(spark, snapshot_dir, name) for name in G.GOLD_TABLES}, {name: G.read_gold(lake, name) for name in G.GOLD_TABLES}
    )


def existing_lakehouse_refresh(
    spark: SparkSession, folder: str, root: str | None = None, raw_dir: str | None = None,
    max_removed_share: float = DEFAULT.max_removed_share, zone_csv: str | None = None,
) -> DataFrame:
    """Bring the lakehouse at `root` up to date and report what happened to each stored table.

    Without a root, that of the previous load is refreshed. Monthly files come
    from raw_dir and the zone lookup from the published CSV if they are given,
    else from the tables in `folder`.
    """
    src, settings = sources(spark, folder), Settings(max_removed_share=max_removed_share)
    lake = Lakehouse(spark, root) if root else previous_lakehouse(spark, folder)
    frames = raw_folder_frames(spark, raw_dir, settings.raw_pattern) if raw_dir else raw_frames_of(src, settings)
    zones = read_zone_csv(spark, zone_csv) if zone_csv else src.zones()
    return C.refresh_report(lake, frames, zones, folder_listing(spark, raw_dir) if raw_dir else src.listing(), settings)


def stored_scalar_checks(
    spark: SparkSession, folder: str, root: str | None = None, checks: Iterable[tuple[str, str, float | None]] = C.SCALAR_CHECKS
) -> DataFrame:
    """One-value queries over the stored tables at `root`, or over fresh ones, against expected values."""
    return C.scalar_checks(lakehouse_of(spark, folder, root), checks)


# ---------------------------------------------------------------- analyses


def _silver_job(fn):
    def job(spark: SparkSession, folder: str, **options) -> DataFrame:
        return fn(silver_of(sources(spark, folder)), **options)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


duration_quantiles_by_era = _silver_job(A.duration_quantiles_by_era)
duration_histogram_by_era = _silver_job(A.duration_histogram_by_era)
approx_fare_quantiles_by_era = _silver_job(A.approx_fare_quantiles_by_era)
approx_duration_quantiles_by_hour = _silver_job(A.approx_duration_quantiles_by_hour)
approx_distinct_routes_by_era = _silver_job(A.approx_distinct_routes_by_era)
borough_congestion_impact = _silver_job(A.borough_congestion_impact)
monthly_congestion_impact = _silver_job(A.monthly_congestion_impact)
daily_focus_trips = _silver_job(A.daily_focus_trips)
fee_did_effect = _silver_job(A.fee_did_effect)
zone_demand_change = _silver_job(A.zone_demand_change)
speed_by_hour_era = _silver_job(A.speed_by_hour_era)
demand_by_weekday_hour = _silver_job(A.demand_by_weekday_hour)
borough_flows_by_era = _silver_job(A.borough_flows_by_era)
payment_mix_by_era = _silver_job(A.payment_mix_by_era)
tip_rate_by_borough_era = _silver_job(A.tip_rate_by_borough_era)
fee_coverage_by_zone = _silver_job(A.fee_coverage_by_zone)
revenue_by_month_borough = _silver_job(A.revenue_by_month_borough)
top_routes_by_era = _silver_job(A.top_routes_by_era)
counterfactual_demand_forecast = _silver_job(A.counterfactual_demand_forecast)
approx_top_routes = _silver_job(A.approx_top_routes)


def airport_pickups_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips from airport zones per zone id and era."""
    src = sources(spark, folder)
    return A.airport_pickups_by_era(silver_of(src), src.zones())


def calendar_adjusted_change(spark: SparkSession, folder: str) -> DataFrame:
    """Focus-borough trips per day before and after the fee start, weekday by weekday."""
    src = sources(spark, folder)
    return A.calendar_adjusted_change(silver_of(src), bronze_of(src))


def trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Trips under way at once in each hour: the peak, when it was first reached, and the mean."""
    return occupancy(standardise(valid_trips(bronze_of(sources(spark, folder))), DEFAULT.fee_start))


def sketch_store(spark: SparkSession, folder: str, months: int = 3, root: str | None = None) -> DataFrame:
    """Trips, distinct routes and fare percentiles of rolling periods, from one stored summary per pickup month.

    Reads the summaries in the lakehouse at `root`, or stores them in a fresh one first.
    """
    lake = Lakehouse(spark, root) if root else Lakehouse.fresh(spark)
    if not root:
        SM.store_summaries(lake, silver_of(sources(spark, folder)))
    return SM.rolling_periods(SM.read_summaries(lake), months)


def headline_rule_sensitivity(spark: SparkSession, folder: str, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """The headline before and after the fee start if one cleaning rule were left out, for each rule."""
    src = sources(spark, folder)
    return AT.rule_sensitivity(bronze_of(src), src.zones(), Settings(focus_borough=focus_borough))


def era_change_decomposition(spark: SparkSession, folder: str, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """The change of mean fare and duration, split into other routes ridden and changes on the same routes."""
    return AT.change_by_routes(silver_of(sources(spark, folder)), focus_borough)


def synthetic_control_effect(spark: SparkSession, folder: str, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Daily focus-borough trips beside those expected from the mix of other zones that matched them before the fee."""
    src = sources(spark, folder)
    return EF.synthetic_control(silver_of(src), bronze_of(src), Settings(focus_borough=focus_borough))


def fee_change_points(spark: SparkSession, folder: str, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Dates between which focus-borough trips, fares and durations kept their level."""
    src = sources(spark, folder)
    return EF.change_points(silver_of(src), bronze_of(src), focus_borough)


def fee_effect_interval(spark: SparkSession, folder: str, focus_borough: str = DEFAULT.focus_borough, resamples: int = 1000) -> DataFrame:
    """Change of the focus borough's mean fare and duration with a 95 % interval."""
    return EF.change_interval(silver_of(sources(spark, folder)), focus_borough, resamples)
