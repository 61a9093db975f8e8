"""Raw monthly trip files: discovery, per-file schemas and reads.

A load takes the top-level files of the raw folder whose names match a glob
(default ``yellow_tripdata_*.parquet``), in name order.  A folder of that name,
as Spark writes a large file in parts, is one such file.  Monthly files differ
in columns, types and letter case, so files are read in groups of identical
schema and merged by name afterwards (see ``tripflow.operators.schema_merge``).
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources import fs

LISTING_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False), T.StructField("modified_at", T.TimestampNTZType(), False)]
)


def glob_regex(pattern: str) -> str:
    """Anchored regular expression for a file-name glob.

    '*' matches any characters except '/', '?' one such character; everything
    else is literal and case-sensitive, so names in subfolders, in other letter
    case or with a further suffix do not match.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def folder_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The raw folder's listing as a (file_name, modified_at) DataFrame; a file written in parts is one row."""
    latest: dict[str, int] = {}
    for path, ms in fs.list_files(spark, folder):
        top = path.split("/")[0]
        name = top if top.endswith(".parquet") else path
        latest[name] = max(ms, latest.get(name, 0))
    rows = [(name, datetime.fromtimestamp(ms / 1000)) for name, ms in sorted(latest.items())]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def discover(listing: DataFrame, pattern: str) -> DataFrame:
    """Files a load takes: names matching the whole pattern, numbered in name order.

    Returns (file_name, load_order, modified_at).  The listing is file metadata,
    so numbering it in one ordered window is cheap at any data size.  Raises
    FileNotFoundError when nothing matches.
    """
    matched = listing.filter(F.col("file_name").rlike(glob_regex(pattern)))
    if matched.isEmpty():
        raise FileNotFoundError(f"no raw file matches {pattern!r}")
    order = Window.orderBy(F.col("file_name").asc())
    return matched.select(
        "file_name",
        F.row_number().over(order).cast("long").alias("load_order"),
        "modified_at",
    ).orderBy("load_order")


def discovered_names(listing: DataFrame, pattern: str) -> list[str]:
    """Names of the discovered files, in load order (a bounded metadata list, one small job)."""
    names = sorted(r[0] for r in listing.filter(F.col("file_name").rlike(glob_regex(pattern))).select("file_name").collect())
    if not names:
        raise FileNotFoundError(f"no raw file matches {pattern!r}")
    return names


def read_raw_files(spark: SparkSession, folder: str, names: list[str], file_column: str = "source_file") -> list[DataFrame]:
    """Read raw files, each row tagged with its file name: one DataFrame per distinct file schema, and one per file written in parts.

    Single files of one schema are read together so that Spark splits them across
    tasks; the schema groups are merged by name later.  A file written in parts
    is large enough for a scan of its own, in which its name is a constant instead
    of being cut out of a path for every row.  Each group keeps the name order of
    its first file.
    """
    groups: dict[tuple[str, str], list[str]] = {}
    for name in names:
        path = f"{folder.rstrip('/')}/{name}"
        schema = spark.read.parquet(path).schema
        groups.setdefault((schema.json(), name if fs.is_folder(spark, path) else ""), []).append(path)
    frames = []
    for (_, in_parts), paths in groups.items():
        file_name = F.lit(in_parts) if in_parts else F.col("_metadata.file_name")
        frames.append(spark.read.parquet(*paths).select("*", file_name.alias(file_column)))
    return frames


def file_schema(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """(column name, Spark SQL type name) pairs of a raw frame, in order."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name not in exclude]


# Check SQL: the files a default load takes, numbered in name order.
DISCOVERY_SQL = r"""
SELECT file_name, row_number() OVER (ORDER BY file_name) AS load_order, modified_at
FROM raw_files WHERE regexp_full_match(file_name, '^yellow_tripdata_[^/]*\.parquet$')
ORDER BY load_order"""

# Check SQL: the default monthly file read as published.
RAW_FILE_SQL = """
SELECT * EXCLUDE (source_file) FROM yellow_trips_legacy WHERE source_file = 'yellow_tripdata_2024-12.parquet'"""
