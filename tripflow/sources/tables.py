"""A folder of source tables: the raw trip records, the zone lookup and the raw-folder listing.

Trip records are kept as two Parquet tables, one per raw file schema (the
2024 files and the 2025 files).  Each row names the monthly raw file that
published it in ``source_file``; together the two tables stand for the raw
folder.  ``raw_files`` is the folder's listing, ``taxi_zones`` the zone lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Trip tables in the name order of the files they hold: the older schema first.
TRIP_TABLES = ("yellow_trips_legacy", "yellow_trips")
ZONES_TABLE = "taxi_zones"
LISTING_TABLE = "raw_files"
FILE_COLUMN = "source_file"


@dataclass(frozen=True)
class SourceTables:
    """The source tables of one folder, read as DataFrames."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def raw_frames(self, files: list[str] | None = None) -> list[DataFrame]:
        """One DataFrame per raw schema group, rows tagged by source_file.

        With `files`, only rows of those files are taken (the filter reaches
        the Parquet scan as an IN predicate).
        """
        frames = []
        for name in TRIP_TABLES:
            df = self.table(name)
            if files is not None:
                df = df.filter(F.col(FILE_COLUMN).isin(list(files)))
            frames.append(df)
        return frames

    def raw_file(self, file_name: str) -> DataFrame:
        """The rows of one monthly raw file, with that file's own columns and types."""
        for name in TRIP_TABLES:
            df = self.table(name)
            hit = df.filter(F.col(FILE_COLUMN) == file_name)
            if not hit.select(F.lit(1)).isEmpty():
                return hit.drop(FILE_COLUMN)
        return self.table(TRIP_TABLES[0]).filter(F.lit(False)).drop(FILE_COLUMN)

    def zones(self) -> DataFrame:
        return self.table(ZONES_TABLE)

    def listing(self) -> DataFrame:
        return self.table(LISTING_TABLE)
