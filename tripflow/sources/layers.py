"""Stored layer tables: read, replace and append, under one lakehouse folder.

Layout: ``<root>/bronze`` (one partition folder per source file,
``_source_file=<name>``), ``<root>/silver``, ``<root>/silver_quarantine``,
``<root>/gold/<table>`` and ``<root>/gold_snapshot/<table>.parquet``.
Partitioning Bronze by source file lets per-file reads skip the other
months, and lets a file-by-file stream publish each file as one folder.

Replacing a table writes the new data to a sibling staging folder first and
swaps it in only after the write succeeded, so a failed write leaves the old
table readable.  The replaced version is moved aside to
``<table>.replaced-<id>``; a version this run wrote itself (such as the
previous micro-batch's result of a stream) is then removed, any older one is
kept and its retention left to the operator.  (Parquet has no transaction log: readers running during the swap
may see a missing table for a moment, and the swap is not atomic on object
stores.  Pass a transactional ``table_format`` where that matters.)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.sources import fs

LINEAGE = ("_ingested_at", "_source_file")
#: Files that a task keeps open while it writes partition folders; rows of any further folders are sorted first.
OPEN_FILES = 16


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(value))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def unsorted_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Writes by few partition values keep one file open for each, instead of sorting all rows by them."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)


class Lakehouse:
    """Stored layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_format = table_format
        # tables whose current version this object wrote (in this run)
        self._written_here: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, table_format: str = "parquet") -> Lakehouse:
        """A new lakehouse under the session's shared work folder."""
        return cls(spark, fs.fresh_folder(spark, "lakehouse"), table_format)

    # ------------------------------------------------------------------ paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def gold_table(self, name: str) -> str:
        return f"gold/{name}"

    @property
    def snapshot_dir(self) -> str:
        return f"{self.root}/gold_snapshot"

    def exists(self, table: str) -> bool:
        return fs.exists(self.spark, self.path(table))

    # ------------------------------------------------------------------ reads
    # Tables whose schema may widen by appends; their files' schemas are merged on read.
    EVOLVING = frozenset({"bronze"})
    # Partition columns of tables stored in partition folders (<column>=<value>).
    PARTITIONED = {"bronze": ("_source_file",)}

    def read(self, table: str) -> DataFrame:
        """Current contents of a stored table.

        Only tables that grow by appends with new columns need their file
        schemas merged (a footer-reading job); the others take one footer.
        """
        reader = self.spark.read.format(self.table_format)
        if self.table_format == "parquet" and table in self.EVOLVING:
            reader = reader.option("mergeSchema", "true")
        df = reader.load(self.path(table))
        for col in self.PARTITIONED.get(table, ()):
            # partition values are texts, whatever their digits look like
            df = df.withColumn(col, F.col(col).cast("string"))
        # In Bronze the lineage columns always come last, whatever order the
        # schemas of appended files merge in.
        if all(c in df.columns for c in LINEAGE):
            rest = [c for c in df.columns if c not in LINEAGE]
            df = df.select(*rest, *[c for c in LINEAGE if c in df.columns])
        return df

    def views(self, **tables: str) -> dict[str, DataFrame]:
        """Register stored tables as temporary views under the given names."""
        frames = {}
        for view, table in tables.items():
            df = self.read(table)
            df.createOrReplaceTempView(view)
            frames[view] = df
        return frames

    # ------------------------------------------------------------------ writes
    def overwrite(self, table: str, df: DataFrame, single_file: bool = False) -> int:
        """Replace a table's data and schema; returns rows written.

        The rows are counted while they are written (no second pass).  On a
        failed write or publication the staging folder is removed and the old
        table is kept.
        `single_file` is for bounded results such as Gold tables.
        """
        staging, rows = self._stage(table, df, single_file)
        try:
            replaced = self._publish(table, staging)
        except Exception:
            fs.delete_own(self.spark, staging)
            raise
        self._published(table, replaced)
        return rows

    def overwrite_together(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Replace several small tables, or none of them if a write or publication fails; rows written by table."""
        staged: dict[str, tuple[str, int]] = {}
        published: dict[str, str | None] = {}
        try:
            for table, df in tables.items():
                staged[table] = self._stage(table, df, single_file=True)
            for table, (staging, _) in staged.items():
                published[table] = self._publish(table, staging)
        except Exception:
            for table, replaced in published.items():  # back to the old tables
                fs.rename(self.spark, self.path(table), staged[table][0])
                if replaced:
                    fs.rename(self.spark, replaced, self.path(table))
            for staging, _ in staged.values():
                fs.delete_own(self.spark, staging)
            raise
        for table, replaced in published.items():
            self._published(table, replaced)
        return {table: rows for table, (_, rows) in staged.items()}

    def _stage(self, table: str, df: DataFrame, single_file: bool) -> tuple[str, int]:
        """Write df beside the table; returns the staging folder and rows written."""
        tag = uuid.uuid4().hex[:12]
        staging = f"{self.path(table)}.staging-{tag}"
        obs = Observation(f"rows_{tag}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if single_file:
            out = out.coalesce(1)
        writer = out.write.format(self.table_format).mode("errorifexists")
        if self.PARTITIONED.get(table):
            writer = writer.partitionBy(*self.PARTITIONED[table])
        try:
            with unsorted_partitions(self.spark):
                writer.save(staging)
        except Exception:
            fs.delete_own(self.spark, staging)
            raise
        return staging, int(obs.get["rows"])

    def _publish(self, table: str, staging: str) -> str | None:
        """Put a staged table in the old one's place; returns where the old one is now, if there was one."""
        target = self.path(table)
        replaced = f"{target}.replaced-{staging.rpartition('-')[2]}" if fs.exists(self.spark, target) else None
        if replaced:
            fs.rename(self.spark, target, replaced)
        else:
            fs.mkdirs(self.spark, target.rsplit("/", 1)[0])
        try:
            fs.rename(self.spark, staging, target)
        except Exception:
            if replaced:
                fs.rename(self.spark, replaced, target)
            raise
        return replaced

    def _published(self, table: str, replaced: str | None) -> None:
        """Note that this run wrote the table, and remove the replaced version if that too was this run's own."""
        target = self.path(table)
        if replaced and target in self._written_here:
            # such as the previous micro-batch of a stream, which need not be kept
            fs.delete_own(self.spark, replaced)
        self._written_here.add(target)

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows to a stored table; returns rows written."""
        tag = uuid.uuid4().hex[:12]
        obs = Observation(f"rows_{tag}")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = out.write.format(self.table_format).mode("append")
        if self.PARTITIONED.get(table):
            writer = writer.partitionBy(*self.PARTITIONED[table])
        writer.save(self.path(table))
        return int(obs.get["rows"])

    def count(self, table: str) -> int:
        """Stored row count of a table."""
        return self.read(table).count()

    def columns(self, table: str) -> list[str]:
        """Column names of a stored table (read from file metadata, no scan)."""
        return self.read(table).columns
