"""Bronze: every raw row as published, schemas merged, stamped with lineage.

A full refresh reads all discovered files in one plan and replaces the
stored table in one write, so a rerun never duplicates rows and a failed
write keeps the previous Bronze.  An append adds one new file and widens the
stored schema when the file brings new columns.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.time import ntz
from tripflow.operators.schema_merge import conform, merge_fields, merge_frames
from tripflow.sources.layers import LINEAGE, Lakehouse
from tripflow.sources.raw import discovered_names, folder_listing, read_raw_files

BRONZE = "bronze"


def ingested_now() -> str:
    """Current UTC wall-clock time, whole seconds, as 'YYYY-MM-DD HH:MM:SS'."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


def bronze_frame(frames: list[DataFrame], file_column: str = "source_file", ingested_at: str | None = None) -> DataFrame:
    """Merge raw frames (given in file-name order) into the Bronze shape.

    The file column becomes ``_source_file``; ``_ingested_at`` is one value for
    the whole load (UTC wall clock, whole seconds) unless the caller fixes it.
    """
    merged, fields = merge_frames(frames, exclude=(file_column,))
    stamp = ingested_at or ingested_now()
    return merged.select(
        *[F.col(f"`{f.name}`") for f in fields],
        ntz(stamp).alias("_ingested_at"),
        F.col(file_column).alias("_source_file"),
    )


def raw_folder_frames(spark: SparkSession, raw_dir: str, pattern: str) -> list[DataFrame]:
    """Discover the raw files of a folder and read them in schema groups."""
    names = discovered_names(folder_listing(spark, raw_dir), pattern)
    return read_raw_files(spark, raw_dir, names, file_column="source_file")


def ingest_bronze(lake: Lakehouse, frames: list[DataFrame], file_column: str = "source_file", ingested_at: str | None = None) -> int:
    """Replace stored Bronze with the merged raw frames; returns rows loaded."""
    return lake.overwrite(BRONZE, bronze_frame(frames, file_column, ingested_at))


def append_file(lake: Lakehouse, frame: DataFrame, file_column: str = "source_file", ingested_at: str | None = None) -> int:
    """Append one raw file's rows to stored Bronze, widening the stored schema.

    New columns read NULL in earlier rows.  When a stored column must change
    type (long to double), the stored rows are rewritten with the wider type
    first, through the same staged replace as a full load.  Returns rows appended.
    """
    stored = lake.read(BRONZE)
    stored_raw = [f for f in stored.schema.fields if f.name not in LINEAGE]
    new_raw = [f for f in frame.schema.fields if f.name != file_column]
    fields = merge_fields([stored_raw, new_raw])
    lineage = [f for f in stored.schema.fields if f.name in LINEAGE]
    widened = {f.name: f.dataType for f in fields}
    if any(widened[f.name] != f.dataType for f in stored_raw):
        lake.overwrite(BRONZE, conform(stored, fields, keep=tuple(f.name for f in lineage)))
    stamp = ingested_at or ingested_now()
    rows = conform(frame, fields, keep=(file_column,)).select(
        *[F.col(f"`{f.name}`") for f in fields],
        ntz(stamp).cast(T.TimestampNTZType()).alias("_ingested_at"),
        F.col(file_column).alias("_source_file"),
    )
    return lake.append(BRONZE, rows)


# Check SQL: Bronze as the merge of both trip tables (all rows, lineage
# column renamed, the load time left out).  Columns in Bronze order.
BRONZE_COLUMNS_SQL = """
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
    CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
    CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge"""

BRONZE_SQL = f"""
bronze AS (
    SELECT {BRONZE_COLUMNS_SQL}, airport_fee, CAST(NULL AS DOUBLE) AS cbd_congestion_fee,
           source_file AS _source_file
    FROM yellow_trips_legacy
    UNION ALL
    SELECT {BRONZE_COLUMNS_SQL}, Airport_fee AS airport_fee, cbd_congestion_fee,
           source_file AS _source_file
    FROM yellow_trips
)"""


def with_bronze(select: str) -> str:
    """Check SQL: `select` over the CTE `bronze`."""
    return f"WITH {BRONZE_SQL}\n{select}"
