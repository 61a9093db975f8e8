"""Bronze as files arrive: each monthly raw file is loaded exactly once.

Arrivals are a stream of file paths (a ``binaryFile`` source that never reads
file contents).  A monthly file is one Parquet file, or a folder of part files
as Spark writes a large one, which must be moved in whole.  Each micro-batch reads its arrived files with their own
Parquet schemas - files differ in columns, types and letter case - conforms
them to the Bronze schema declared up front, and publishes each file as the
Bronze partition folder ``<bronze>/_source_file=<file name>/`` - the layout a
batch load writes too.  A file is written to a staging folder and
renamed into place only when complete, and a file whose folder already
exists is skipped, so a replayed batch or a restart never loads a file twice
and never loses one.  ``_ingested_at`` is one value per micro-batch.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.time import ntz
from tripflow.operators.aggregates import together_by
from tripflow.operators.schema_merge import conform
from tripflow.plans.bronze import ingested_now
from tripflow.plans.parallel import run_together
from tripflow.sources import fs

# The merged schema of the monthly files, declared before any file arrives.
BRONZE_RAW_FIELDS = [
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
]
# Columns that every file has and that set most trips apart.
TRIP_KEYS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")
BRONZE_SCHEMA = T.StructType(
    BRONZE_RAW_FIELDS
    + [T.StructField("_ingested_at", T.TimestampNTZType()), T.StructField("_source_file", T.StringType())]
)

# A file loads however much older it is than the newest one seen; by default a week is too old.
ANY_AGE = "36500d"
# Arrived files, or part files of a monthly folder, that one micro-batch takes at most.
FILES_PER_BATCH = 256
# Monthly files that are loaded side by side. A file with few row groups keeps only few tasks busy.
SIDE_BY_SIDE = 4

_ARRIVALS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def file_arrivals(spark: SparkSession, landing_dir: str, pattern: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream of arriving top-level files whose names match the glob, and of the part files in such folders (paths only)."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_ARRIVALS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .load(f"{landing_dir.rstrip('/')}/{pattern}")
        .select("path")
    )


def conformed_file(spark: SparkSession, path: str, ingested_at: str) -> DataFrame:
    """One raw file, read with its own schema, in the declared Bronze shape (without the file column)."""
    raw = spark.read.parquet(path)
    return conform(raw, BRONZE_RAW_FIELDS).select("*", ntz(ingested_at).alias("_ingested_at"))


# Characters that are %-escaped in partition folder names, as Spark writes them.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(1, 32)}


def partition_folder(column: str, value: str) -> str:
    """The folder name Spark uses for one partition value."""
    return column + "=" + "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in value)


def publish_file(spark: SparkSession, bronze_dir: str, path: str, ingested_at: str, distinct: bool = False) -> bool:
    """Load one arrived file into Bronze unless it is already there; True when loaded now.

    The file becomes the Bronze partition ``_source_file=<name>``, the same
    layout a batch load writes. With `distinct`, equal rows of the file are
    loaded once.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    target = f"{bronze_dir}/{partition_folder('_source_file', name)}"
    if fs.exists(spark, target):
        return False
    staging = f"{bronze_dir}/_staging-{uuid.uuid4().hex[:12]}"
    rows = conformed_file(spark, path, ingested_at)
    if distinct:
        rows = together_by(rows, rows.count(), TRIP_KEYS).dropDuplicates()
    rows.write.mode("errorifexists").parquet(staging)
    fs.rename(spark, staging, target)
    return True


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    pattern: str = "yellow_tripdata_*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    distinct: bool = False,
) -> StreamingQuery:
    """Start loading arriving raw files into the Bronze folder.

    With `distinct`, each distinct trip is loaded once. Only rows of one file can
    be copies of each other, since the file is part of a row; so a file is compared
    with itself when it arrives, and nothing is remembered from one to the next.
    """
    fs.mkdirs(spark, bronze_dir)
    depth = fs.qualified(spark, landing_dir).count("/") + 2

    def load(batch: DataFrame, epoch_id: int) -> None:
        # at most files_per_batch paths: a bounded list of names; part files stand for their monthly folder
        paths = sorted({"/".join(r.path.split("/")[:depth]) for r in batch.collect()})
        stamp = ingested_now()
        run_together({p: partial(publish_file, spark, bronze_dir, p, stamp, distinct) for p in paths}, SIDE_BY_SIDE)

    writer = file_arrivals(spark, landing_dir, pattern, files_per_batch).writeStream.foreachBatch(load)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Batch read of the stream-built Bronze (all published files)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_dir)


def bronze_as_stream(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Stream of the rows of files published to Bronze, whether by a stream or a batch load."""
    return spark.readStream.schema(BRONZE_SCHEMA).option("maxFileAge", ANY_AGE).parquet(bronze_dir)
