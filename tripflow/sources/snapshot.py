"""Gold snapshots: each Gold table as one plain Parquet file that a dashboard can read.

Gold tables are bounded (a few dozen rows each), so writing each through a
single task is safe.  The file is written under a staging folder and then
moved to ``<snapshot_dir>/<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources import fs


def export_table(spark: SparkSession, df: DataFrame, snapshot_dir: str, name: str) -> int:
    """Write df as the single file <snapshot_dir>/<name>.parquet; returns rows written."""
    staging = f"{snapshot_dir}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.mode("errorifexists").parquet(staging)
    parts = fs.part_files(spark, staging, ".parquet")
    target = f"{snapshot_dir}/{name}.parquet"
    if fs.exists(spark, target):
        fs.rename(spark, target, f"{target}.replaced-{uuid.uuid4().hex[:12]}")
    fs.rename(spark, parts[0], target)
    fs.delete_own(spark, staging)
    return spark.read.parquet(target).count()


def read_snapshot(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """One exported Gold table by name."""
    return spark.read.parquet(f"{snapshot_dir}/{name}.parquet")


def multiset_difference(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """(rows of left without a matching right row, the reverse), each copy counted, NULL equal to NULL."""
    return left.exceptAll(right).count(), right.exceptAll(left).count()
