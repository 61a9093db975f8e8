"""Storage: staged replace keeps the old table on failure, append widens the schema, discovery and snapshots."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripflow.plans.bronze import append_file, ingest_bronze
from tripflow.sources import snapshot as S
from tripflow.sources.layers import Lakehouse
from tripflow.sources.raw import discover, discovered_names, folder_listing, glob_regex, read_raw_files


def test_failed_replace_keeps_the_old_table(spark, scratch):
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    lake.overwrite("t", spark.range(5))
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("boom"))
    with pytest.raises(Exception):
        lake.overwrite("t", bad.select(F.assert_true(F.col("boom").isNull() & F.lit(False)).alias("x")))
    assert sorted(r.id for r in lake.read("t").collect()) == [0, 1, 2, 3, 4]
    assert [n for n in os.listdir(os.path.join(scratch, "lake")) if "staging" in n] == []


def test_replace_changes_data_and_schema(spark, scratch):
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    assert lake.overwrite("t", spark.range(5)) == 5
    assert lake.overwrite("t", spark.range(2).select(F.lit("x").alias("s"))) == 2
    df = lake.read("t")
    assert df.columns == ["s"] and df.count() == 2


def _raw(path, table):
    pq.write_table(table, path)


def test_append_widens_schema_and_types(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    # made-up rows: the older file has long counts, the newer one doubles and a new column
    _raw(os.path.join(raw, "yellow_tripdata_2024-01.parquet"), pa.table({"n": pa.array([1, 2], pa.int64()), "Fee": [0.5, 0.5]}))
    _raw(os.path.join(raw, "yellow_tripdata_2024-02.parquet"), pa.table({"N": [1.5], "fee": [1.0], "extra": ["a"]}))
    frames = read_raw_files(spark, raw, ["yellow_tripdata_2024-01.parquet"])
    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    ingest_bronze(lake, frames, ingested_at="2024-03-01 00:00:00")
    new = read_raw_files(spark, raw, ["yellow_tripdata_2024-02.parquet"])[0]
    assert append_file(lake, new, ingested_at="2024-03-02 00:00:00") == 1
    bronze = lake.read("bronze")
    assert bronze.columns == ["n", "Fee", "extra", "_ingested_at", "_source_file"]
    assert dict(bronze.dtypes)["n"] == "double"
    rows = sorted((r.n, r.extra, r._source_file) for r in bronze.collect())
    assert rows == [
        (1.0, None, "yellow_tripdata_2024-01.parquet"),
        (1.5, "a", "yellow_tripdata_2024-02.parquet"),
        (2.0, None, "yellow_tripdata_2024-01.parquet"),
    ]


def test_discovery_takes_top_level_exact_names(spark):
    names = [
        "yellow_tripdata_2024-10.parquet",
        "yellow_tripdata_2025-04.parquet",
        "green_tripdata_2025-01.parquet",
        "yellow_tripdata_2025-02.parquet.tmp",
        "Yellow_Tripdata_2024-09.parquet",
        "archive/yellow_tripdata_2024-09.parquet",
        "zone_lookup.csv",
    ]
    listing = spark.createDataFrame([(n,) for n in names], "file_name string").withColumn(
        "modified_at", F.lit("2025-05-20 09:00:00").cast("timestamp_ntz")
    )
    got = [(r.file_name, r.load_order) for r in discover(listing, "yellow_tripdata_*.parquet").collect()]
    assert got == [("yellow_tripdata_2024-10.parquet", 1), ("yellow_tripdata_2025-04.parquet", 2)]
    with pytest.raises(FileNotFoundError):
        discovered_names(listing, "fhv_*.parquet")
    assert glob_regex("a?b*.c") == r"^a[^/]b[^/]*\.c$"


def test_folder_listing_sees_subfolders(spark, scratch):
    os.makedirs(os.path.join(scratch, "raw", "archive"))
    for n in ("yellow_tripdata_2024-01.parquet", "archive/yellow_tripdata_2023-12.parquet"):
        _raw(os.path.join(scratch, "raw", n), pa.table({"a": [1]}))
    listing = folder_listing(spark, os.path.join(scratch, "raw"))
    assert sorted(r.file_name for r in listing.collect()) == [
        "archive/yellow_tripdata_2023-12.parquet",
        "yellow_tripdata_2024-01.parquet",
    ]
    assert discovered_names(listing, "yellow_tripdata_*.parquet") == ["yellow_tripdata_2024-01.parquet"]


def test_snapshot_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1, 2.5), ("a", 1, 2.5), ("b", None, None)], "k string, n long, v double")
    assert S.export_table(spark, df, scratch, "t") == 3
    assert os.path.isfile(os.path.join(scratch, "t.parquet"))
    back = S.read_snapshot(spark, scratch, "t")
    assert back.schema == df.schema
    assert S.multiset_difference(df, back) == (0, 0)
    assert S.multiset_difference(df.limit(2), back) == (0, 1)


def test_replacing_own_version_leaves_no_backup(spark, scratch):
    root = os.path.join(scratch, "lake")
    first = Lakehouse(spark, root)
    first.overwrite("t", spark.range(3))
    for n in (4, 5, 6):  # same run: earlier versions are its own
        first.overwrite("t", spark.range(n))
    assert sorted(os.listdir(root)) == ["t"]
    second = Lakehouse(spark, root)  # a later run keeps what it did not write
    second.overwrite("t", spark.range(7))
    assert len([n for n in os.listdir(root) if n.startswith("t.replaced-")]) == 1
    assert second.count("t") == 7


def test_failed_publication_keeps_the_old_table(spark, scratch, monkeypatch):
    from tripflow.sources import fs

    lake = Lakehouse(spark, os.path.join(scratch, "lake"))
    lake.overwrite("t", spark.range(3))
    rename = fs.rename

    def failing(spark, src, dst):
        if ".staging-" in src:
            raise OSError("refused")
        rename(spark, src, dst)

    monkeypatch.setattr(fs, "rename", failing)
    with pytest.raises(OSError):
        lake.overwrite("t", spark.range(5))
    assert lake.count("t") == 3 and os.listdir(os.path.join(scratch, "lake")) == ["t"]
