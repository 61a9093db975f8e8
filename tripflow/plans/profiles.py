"""Profiles of the raw files and layers: volumes, NULLs, schemas, duplicates and lookups.

Profiles of trips are single aggregations (one scan); profiles of schemas and
listings work on metadata, whose size is bounded by the number of files.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import sqltext as sql
from tripflow.functions.numeric import exact_mean, round_ratio
from tripflow.functions.time import fee_era
from tripflow.operators.enrich import bounded_broadcast
from tripflow.operators.rules import kept_flag
from tripflow.operators.schema_merge import mergeable
from tripflow.settings import DEFAULT

# Raw columns Silver needs besides the fee, as published (matched ignoring case).
REQUIRED_RAW_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
)


# ---------------------------------------------------------------- raw files
def rows_per_raw_file(discovered: DataFrame, raw_frames: list[DataFrame], file_column: str = "source_file") -> DataFrame:
    """Trip rows per discovered file, 0 for a file without trips, in name order."""
    counts = None
    for df in raw_frames:
        c = df.groupBy(F.col(file_column).alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    counts = counts.groupBy("file_name").agg(F.sum("rows").alias("rows"))
    files = bounded_broadcast(discovered.select("file_name"))
    return (
        files.join(counts, "file_name", "left")
        .select("file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
        .orderBy("file_name")
    )


def files_of(raw_frames: list[DataFrame], file_column: str = "source_file") -> list[list[str]]:
    """File names present in each raw frame (a metadata-sized list per frame)."""
    return [sorted(r[0] for r in df.select(file_column).distinct().collect()) for df in raw_frames]


def file_schemas(raw_frames: list[DataFrame], file_column: str = "source_file") -> dict[str, list[tuple[str, str]]]:
    """Each file's (column, type) list: the schema of the frame holding its rows."""
    out = {}
    for df, names in zip(raw_frames, files_of(raw_frames, file_column)):
        cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name != file_column]
        for n in names:
            out[n] = cols
    return dict(sorted(out.items()))


RAW_SCHEMA_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("position", T.LongType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("same_in_all_files", T.BooleanType(), False),
    ]
)


def raw_schemas(spark: SparkSession, schemas: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """One row per file and column, flagging columns that are not the same in every file."""
    by_file = {f: {n.lower(): t for n, t in cols} for f, cols in schemas.items()}
    rows = []
    for f, cols in schemas.items():
        for i, (name, typ) in enumerate(cols, start=1):
            same = all(other.get(name.lower()) == typ for other in by_file.values())
            rows.append((f, i, name, typ, same))
    return spark.createDataFrame(rows, RAW_SCHEMA_ROWS).orderBy("file_name", "position")


SCHEMA_CHECK_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("type_changes", T.ArrayType(T.StringType(), False), False),
        T.StructField("valid", T.BooleanType(), False),
    ]
)


def raw_schema_check(spark: SparkSession, schemas: dict[str, list[tuple[str, str]]], required: tuple[str, ...] = REQUIRED_RAW_COLUMNS) -> DataFrame:
    """Per file: required columns missing, columns whose type differs between files, and validity."""
    by_file = {f: {n.lower(): t for n, t in cols} for f, cols in schemas.items()}
    types_of: dict[str, set[str]] = {}
    for cols in by_file.values():
        for n, t in cols.items():
            types_of.setdefault(n, set()).add(t)
    parse = T._parse_datatype_string
    rows = []
    for f, cols in by_file.items():
        missing = sorted(r for r in required if r.lower() not in cols)
        changes = sorted(n for n, t in cols.items() if len(types_of[n]) > 1)
        ok_changes = all(
            {parse(t) for t in types_of[n]} <= {T.LongType(), T.DoubleType()} and mergeable(T.LongType(), T.DoubleType())
            for n in changes
        )
        rows.append((f, missing, changes, not missing and ok_changes))
    return spark.createDataFrame(rows, SCHEMA_CHECK_ROWS).orderBy("file_name")


# ---------------------------------------------------------------- bronze
def rows_per_file(bronze: DataFrame) -> DataFrame:
    """Bronze rows per source file."""
    return bronze.groupBy("_source_file").agg(F.count(F.lit(1)).alias("n")).orderBy("_source_file")


def nulls_per_file(bronze: DataFrame, column: str = "cbd_congestion_fee") -> DataFrame:
    """Per source file, rows with and without a value in `column` (the fee by default)."""
    c = F.col(column) if column in bronze.columns else F.lit(None)
    return (
        bronze.groupBy("_source_file")
        .agg(F.count(c).alias("has_value"), F.count_if(c.isNull()).alias("is_null"))
        .orderBy("_source_file")
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Rows, non-NULL and exact distinct counts for every column.

    One branch per column, all in one job: each branch reads only its column,
    groups by value (duplicates collapse map-side, so only distinct values
    per task are shuffled) and counts the groups.  This avoids expanding every
    row once per column, which a multi-column distinct aggregation would do.
    Spark normalises -0.0 to 0.0 (and every NaN to one NaN) when grouping;
    strings compare exactly.
    """
    parts = []
    for i, c in enumerate(bronze.columns):
        v = F.col(f"`{c}`")
        per_value = bronze.select(v.alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("k"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("k"))), F.lit(0)).cast("long").alias("non_null"),
                F.count("v").cast("long").alias("distinct_values"),
            ).select(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("long").alias("position"),
                "rows",
                "non_null",
                "distinct_values",
            )
        )
    return reduce(DataFrame.unionByName, parts).orderBy("position")


def reconciliation_from_counts(counts: DataFrame, max_removed_share: float = DEFAULT.max_removed_share) -> DataFrame:
    """Removed share and limit flag from per-file (bronze_rows, kept_rows) counts.

    The flag compares the unrounded share with the limit exactly, in integers.
    """
    limit = Fraction(Decimal(str(max_removed_share)))
    removed = F.col("bronze_rows") - F.col("kept_rows")
    return counts.select(
        "_source_file",
        "bronze_rows",
        "kept_rows",
        round_ratio(removed, F.col("bronze_rows"), 4).alias("removed_share"),
        (removed * F.lit(limit.denominator) > F.col("bronze_rows") * F.lit(limit.numerator)).alias("over_limit"),
    )


def file_reconciliation(bronze: DataFrame, max_removed_share: float = DEFAULT.max_removed_share) -> DataFrame:
    """Per source file: Bronze rows, rows passing every Silver rule, removed share and a limit flag."""
    counts = bronze.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(kept_flag()).alias("kept_rows")
    )
    return reconciliation_from_counts(counts, max_removed_share).orderBy("_source_file")


def late_rows_by_file(bronze: DataFrame, fee_start: str = DEFAULT.fee_start) -> DataFrame:
    """Rows picked up outside their file's month, and rows whose era differs from the file month's era."""
    ym = F.regexp_extract("_source_file", r"(\d{4}-\d{2})\.parquet$", 1)
    start_date = F.to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")
    start = F.when(ym != "", start_date.cast("timestamp_ntz"))
    nxt = F.when(ym != "", F.add_months(start_date, 1).cast("timestamp_ntz"))
    p = F.col("tpep_pickup_datetime")
    shaped = bronze.select("_source_file", p.alias("p"), start.alias("s"), nxt.alias("e"))
    p, s, e = F.col("p"), F.col("s"), F.col("e")
    return (
        shaped.groupBy("_source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(p < s).alias("before_month"),
            F.count_if((p >= s) & (p < e)).alias("in_month"),
            F.count_if(p >= e).alias("after_month"),
            F.count_if(fee_era(p, fee_start) != fee_era(s, fee_start)).alias("era_differs"),
        )
        .orderBy("_source_file")
    )


def duplicate_trip_report(bronze: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, extra copies and rows repeated more than once.

    Copies are equal in every column but the load time (NULL equals NULL,
    -0.0 equals 0.0).  Grouping by the full row combines copies map-side
    before the shuffle, so a heavily repeated row stays cheap.
    """
    cols = [c for c in bronze.columns if c != "_ingested_at"]
    groups = bronze.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
    return (
        groups.groupBy("_source_file")
        .agg(
            F.sum("_c").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_c") > 1).alias("repeated_groups"),
        )
        .select(
            "_source_file",
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            "repeated_groups",
        )
        .orderBy("_source_file")
    )


# ---------------------------------------------------------------- silver
def trips_by_era(silver: DataFrame) -> DataFrame:
    """Silver rows per fee era."""
    return silver.groupBy("congestion_era").agg(F.count(F.lit(1)).alias("trips")).orderBy("congestion_era")


def top_boroughs(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k pickup boroughs with most trips; NULL is a group and sorts after every text."""
    counts = silver.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("pickup_borough").asc_nulls_last()).limit(k)


def fee_by_era(silver: DataFrame) -> DataFrame:
    """Exact mean fee per era, rounded to 3 decimals."""
    return (
        silver.groupBy("congestion_era")
        .agg(exact_mean(F.col("cbd_congestion_fee"), 3).alias("avg_fee"))
        .orderBy("congestion_era")
    )


def overall(silver: DataFrame) -> DataFrame:
    """Exact mean fare and distance over all of Silver, one row."""
    return silver.agg(
        exact_mean(F.col("fare_amount"), 2).alias("avg_fare"),
        exact_mean(F.col("trip_distance"), 2).alias("avg_distance"),
    )


# ---------------------------------------------------------------- lookups
def zone_lookup_quality(zones: DataFrame) -> DataFrame:
    """Per LocationID: repeated rows, borough texts, names shared with other ids, blanks and NULL names."""
    shared_names = (
        zones.filter(F.col("Zone").isNotNull())
        .groupBy("Zone")
        .agg(F.count_distinct("LocationID").alias("_ids"))
        .filter(F.col("_ids") > 1)
        .select(F.col("Zone").alias("_shared"))
    )
    tagged = zones.join(bounded_broadcast(shared_names), zones["Zone"] == F.col("_shared"), "left")
    z = F.col("Zone")
    return (
        tagged.groupBy("LocationID")
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.array_sort(F.collect_set("Borough")).alias("boroughs"),
            F.max(F.col("_shared").isNotNull()).alias("zone_shared"),
            F.coalesce(F.max(z.rlike(r"^\s|\s$")), F.lit(False)).alias("name_has_outer_blank"),
            F.max(z.isNull()).alias("null_zone"),
        )
        .orderBy("LocationID")
    )


def unmatched_zone_report(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids used by valid trips that the lookup lacks, per role, with trips and share."""
    ids = bounded_broadcast(zones.select(F.col("LocationID").alias("_id")).distinct())
    parts = []
    for role, col in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        per_id = valid_trips.groupBy(F.col(col).alias("location_id")).agg(F.count(F.lit(1)).alias("trips"))
        per_id = per_id.withColumn("_all", F.sum("trips").over(Window.partitionBy()))
        lacking = per_id.join(ids, per_id["location_id"] == ids["_id"], "left_anti")
        parts.append(
            lacking.select(
                F.lit(role).alias("role"),
                "location_id",
                "trips",
                round_ratio(F.col("trips"), F.col("_all"), 6).alias("share"),
            )
        )
    return parts[0].unionByName(parts[1]).orderBy("role", "location_id")


# ---------------------------------------------------------------- check SQL
def _bronze_sql(select: str) -> str:
    from tripflow.plans.bronze import with_bronze

    return with_bronze(select)


_KEPT_SQL = """(fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND trip_distance < 100
    AND passenger_count BETWEEN 1 AND 6 AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 1440) IS TRUE"""

ROWS_PER_FILE_SQL = _bronze_sql("SELECT _source_file, COUNT(*) AS n FROM bronze GROUP BY 1 ORDER BY 1")

NULLS_PER_FILE_SQL = _bronze_sql("""
SELECT _source_file, COUNT(cbd_congestion_fee) AS has_value,
       COUNT(*) FILTER (WHERE cbd_congestion_fee IS NULL) AS is_null
FROM bronze GROUP BY 1 ORDER BY 1""")

FILE_RECONCILIATION_SQL = _bronze_sql(f"""
SELECT _source_file, bronze_rows, kept_rows,
       {sql.ratio('bronze_rows - kept_rows', 'bronze_rows', 4)} AS removed_share,
       (bronze_rows - kept_rows) * 10 > bronze_rows * 3 AS over_limit
FROM (SELECT _source_file, COUNT(*) AS bronze_rows, COUNT(*) FILTER (WHERE {_KEPT_SQL}) AS kept_rows
      FROM bronze GROUP BY 1) ORDER BY 1""")

LATE_ROWS_SQL = _bronze_sql("""
SELECT _source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime < s) AS before_month,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime >= s AND tpep_pickup_datetime < s + INTERVAL 1 MONTH) AS in_month,
       COUNT(*) FILTER (WHERE tpep_pickup_datetime >= s + INTERVAL 1 MONTH) AS after_month,
       COUNT(*) FILTER (WHERE (tpep_pickup_datetime >= TIMESTAMP '2025-01-01') <> (s >= TIMESTAMP '2025-01-01')) AS era_differs
FROM (SELECT *, CAST(regexp_extract(_source_file, '(\\d{4}-\\d{2})\\.parquet$', 1) || '-01' AS TIMESTAMP) AS s FROM bronze)
GROUP BY 1 ORDER BY 1""")

DUPLICATE_TRIPS_SQL = _bronze_sql("""
SELECT _source_file, SUM(c)::BIGINT AS rows, COUNT(*) AS distinct_rows, (SUM(c) - COUNT(*))::BIGINT AS extra_copies,
       COUNT(*) FILTER (WHERE c > 1) AS repeated_groups
FROM (SELECT *, COUNT(*) AS c FROM bronze GROUP BY ALL)
GROUP BY 1 ORDER BY 1""")

# Over Silver.
TRIPS_BY_ERA_SQL = "SELECT congestion_era, COUNT(*) AS trips FROM silver GROUP BY 1 ORDER BY 1"

TOP_BOROUGHS_SQL = (
    "SELECT pickup_borough, COUNT(*) AS n FROM silver GROUP BY 1 ORDER BY n DESC, pickup_borough ASC NULLS LAST LIMIT 5"
)

FEE_BY_ERA_SQL = (
    f"SELECT congestion_era, {sql.mean('cbd_congestion_fee', 3)} AS avg_fee FROM silver GROUP BY 1 ORDER BY 1"
)

OVERALL_SQL = (
    f"SELECT {sql.mean('fare_amount', 2)} AS avg_fare, {sql.mean('trip_distance', 2)} AS avg_distance FROM silver"
)

REJECTS_BY_RULE_SQL = _bronze_sql("""
SELECT rule, COUNT(*) FILTER (WHERE failed) AS failed_rows, COUNT(*) FILTER (WHERE failed AND n_failed = 1) AS sole_failed_rows
FROM (
    SELECT *, SUM(failed::INT) OVER (PARTITION BY rid) AS n_failed
    FROM (
        SELECT rid, UNNEST([
            {'rule': 'fare_positive', 'failed': (fare_amount > 0) IS NOT TRUE},
            {'rule': 'total_positive', 'failed': (total_amount > 0) IS NOT TRUE},
            {'rule': 'distance_positive', 'failed': (trip_distance > 0) IS NOT TRUE},
            {'rule': 'distance_below_100', 'failed': (trip_distance < 100) IS NOT TRUE},
            {'rule': 'passengers_1_to_6', 'failed': (passenger_count BETWEEN 1 AND 6) IS NOT TRUE},
            {'rule': 'dropoff_after_pickup', 'failed': (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE},
            {'rule': 'duration_1_to_1440', 'failed':
                (date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 1440) IS NOT TRUE}
        ], max_depth := 2)
        FROM (SELECT *, row_number() OVER () AS rid FROM bronze)
    )
)
GROUP BY rule""")

UNMATCHED_ZONES_SQL = _bronze_sql(f"""
SELECT role, location_id, trips, {sql.ratio('trips', 'total', 6)} AS share
FROM (
    SELECT 'pickup' AS role, PULocationID AS location_id, COUNT(*) AS trips FROM (FROM bronze WHERE {_KEPT_SQL}) GROUP BY 2
    UNION ALL
    SELECT 'dropoff', DOLocationID, COUNT(*) FROM (FROM bronze WHERE {_KEPT_SQL}) GROUP BY 2
) u, (SELECT COUNT(*) AS total FROM (FROM bronze WHERE {_KEPT_SQL})) t
WHERE location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
ORDER BY 1, 2""")

RAW_FILE_ROWS_SQL = r"""
SELECT f.file_name, COALESCE(c.rows, 0)::BIGINT AS rows
FROM (SELECT file_name FROM raw_files WHERE regexp_full_match(file_name, '^yellow_tripdata_[^/]*\.parquet$')) f
LEFT JOIN (
    SELECT source_file, COUNT(*) AS rows FROM (
        SELECT source_file FROM yellow_trips_legacy UNION ALL SELECT source_file FROM yellow_trips
    ) GROUP BY 1
) c ON f.file_name = c.source_file
ORDER BY 1"""
