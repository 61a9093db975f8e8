"""Streaming Bronze and Silver on small made-up files: exactly once per file, restarts included."""

import os
import shutil
from datetime import datetime

from pyspark.sql import functions as F

from tests.scenario import ROWS, write_raw_folder
from tripflow.operators import aggregates
from tripflow.plans.bronze import bronze_frame, raw_folder_frames
from tripflow.plans.silver import silver_frame
from tripflow.sources import fs
from tripflow.sources.layers import Lakehouse, session_setting
from tripflow.sources.zones import read_zone_csv
from tripflow.streaming import bronze_stream as B
from tripflow.streaming import silver_stream as S


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_files_load_once_across_restarts_and_replays(spark, scratch):
    raw = write_raw_folder(os.path.join(scratch, "src"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    bronze_dir = os.path.join(scratch, "bronze")
    names = sorted(n for n in os.listdir(raw) if n.endswith(".parquet"))
    for name in names:  # files arrive one at a time; the stream restarts after each
        shutil.copy(os.path.join(raw, name), os.path.join(landing, name))
        if name == names[-1]:  # the last to arrive has an old modification time
            os.utime(os.path.join(landing, name), (1_600_000_000, 1_600_000_000))
        B.start_bronze_stream(spark, landing, bronze_dir, os.path.join(scratch, "ck")).awaitTermination()
    # a replay from a lost checkpoint sees every file again and must not load any twice
    B.start_bronze_stream(spark, landing, bronze_dir, os.path.join(scratch, "ck-lost")).awaitTermination()
    streamed = B.read_stream_bronze(spark, bronze_dir)
    batch = bronze_frame(raw_folder_frames(spark, raw, "yellow_tripdata_*.parquet"))
    assert streamed.count() == ROWS
    cols = [c for c in batch.columns if c != "_ingested_at"]
    assert _same(streamed.select(*cols), batch.select(*cols))
    # columns the declared schema has but these files lack read NULL
    assert streamed.filter("RatecodeID IS NOT NULL OR airport_fee IS NOT NULL").count() == 0

    zones = read_zone_csv(spark, os.path.join(raw, "taxi_zone_lookup.csv"))
    silver_dir = os.path.join(scratch, "silver")
    S.start_silver_stream(B.bronze_as_stream(spark, bronze_dir), zones, silver_dir, os.path.join(scratch, "ck-silver")).awaitTermination()
    assert _same(spark.read.parquet(silver_dir), silver_frame(streamed, zones))


def test_hourly_windows_close_after_the_allowance_and_drop_later_rows(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import types as T

    src = os.path.join(scratch, "pickups")
    os.makedirs(src)
    # made-up pickups: the third file brings a row far behind the watermark (07:00); 11:30 is within it
    waves = [
        [datetime(2025, 1, 6, 10, 5), datetime(2025, 1, 6, 10, 40), datetime(2025, 1, 6, 11, 10), datetime(2025, 1, 6, 12, 20)],
        [datetime(2025, 1, 6, 11, 30), datetime(2025, 1, 6, 15, 0)],
        [datetime(2025, 1, 6, 7, 0), datetime(2025, 1, 6, 16, 10)],
        [datetime(2025, 1, 6, 19, 0)],
    ]
    for i, wave in enumerate(waves):
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(pa.table({"pickup_datetime": pa.array(wave, pa.timestamp("us"))}), path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))  # arrival order
    schema = T.StructType([T.StructField("pickup_datetime", T.TimestampNTZType())])
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "windows")
    S.start_pickups_per_hour(rows, out, os.path.join(scratch, "ck-windows"), lateness="2 hours").awaitTermination()
    got = {(r.window_start.hour, r.trips) for r in spark.read.parquet(out).collect()}
    assert (10, 2) in got and (11, 2) in got and (12, 1) in got
    assert all(h != 7 for h, _ in got)


def test_future_stamped_pickups_do_not_close_windows(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import types as T

    src = os.path.join(scratch, "stamped")
    os.makedirs(src)
    # made-up pickups: the first file's clock error of 2026 must not make the second file late
    files = {"2025-01": [datetime(2025, 1, 6, 10), datetime(2026, 6, 2, 9)], "2025-02": [datetime(2025, 2, 3, 8), datetime(2025, 2, 3, 20)], "2025-03": [datetime(2025, 3, 1, 1)]}
    for i, (month, pickups) in enumerate(files.items()):
        path = os.path.join(src, f"{month}.parquet")
        names = [f"yellow_tripdata_{month}.parquet"] * len(pickups)
        pq.write_table(pa.table({"pickup_datetime": pa.array(pickups, pa.timestamp("us")), "_source_file": names}), path)
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    schema = T.StructType([T.StructField("pickup_datetime", T.TimestampNTZType()), T.StructField("_source_file", T.StringType())])
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "windows")
    S.start_pickups_per_hour(rows, out, os.path.join(scratch, "ck")).awaitTermination()
    got = {(r.window_start, r.trips) for r in spark.read.parquet(out).collect()}
    assert got == {(datetime(2025, 1, 6, 10), 1), (datetime(2025, 2, 3, 8), 1), (datetime(2025, 2, 3, 20), 1)}
    assert [tuple(r) for r in S.future_pickups(spark.read.schema(schema).parquet(src)).collect()] == [("yellow_tripdata_2025-01.parquet", 1)]


def test_files_that_arrived_together_load_in_one_batch(spark, scratch):
    raw = write_raw_folder(scratch)
    query = B.start_bronze_stream(spark, raw, f"{scratch}/bronze", f"{scratch}/ck")
    query.awaitTermination()
    assert B.read_stream_bronze(spark, f"{scratch}/bronze").count() == ROWS
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1


def test_stored_results_are_computed_by_as_many_tasks_as_the_state_has_parts(spark, scratch):
    lake = Lakehouse(spark, scratch)
    state = spark.range(0, 8, numPartitions=4)
    S._replace_each_batch(lake, "result", lambda batch: batch.withColumn("task", F.spark_partition_id()))(state, 0)
    assert sorted(tuple(r) for r in lake.read("result").collect()) == [(i, i // 2) for i in range(8)]
    assert len(fs.part_files(spark, lake.path("result"), ".parquet")) == 1


def test_copies_in_a_long_file_are_found_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 3)
    trips = [(1, datetime(2025, 1, 6, hour), datetime(2025, 1, 6, hour, 9), 10, 20) for hour in range(12)] * 2
    times = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
    rows = spark.createDataFrame(trips, f"VendorID long, {times}, PULocationID long, DOLocationID long")
    rows.coalesce(1).write.parquet(f"{scratch}/trips")
    B.publish_file(spark, f"{scratch}/bronze", f"{scratch}/trips", "2025-02-01 00:00:00", distinct=True)
    stored = spark.read.parquet(f"{scratch}/bronze/_source_file=trips")
    assert sorted(r[0].hour for r in stored.select("tpep_pickup_datetime").collect()) == list(range(12))
    assert len(fs.part_files(spark, f"{scratch}/bronze/_source_file=trips", ".parquet")) > 2


def test_a_month_written_in_parts_loads_once_as_one_file(spark, scratch):
    raw = write_raw_folder(scratch)
    months = bronze_frame(raw_folder_frames(spark, raw, "yellow_tripdata_*.parquet"))
    landing = f"{scratch}/landing"
    for name in ("yellow_tripdata_2024-11.parquet", "yellow_tripdata_2025-02.parquet"):
        spark.read.parquet(f"{raw}/{name}").repartition(3).write.parquet(f"{landing}/{name}")
    # one part file per micro-batch: the later ones find their month loaded
    B.start_bronze_stream(spark, landing, f"{scratch}/bronze", f"{scratch}/ck", files_per_batch=1).awaitTermination()
    cols = [c for c in months.columns if c != "_ingested_at"]
    assert _same(B.read_stream_bronze(spark, f"{scratch}/bronze").select(*cols), months.select(*cols))
    # a batch load of the same folder takes the same two files
    loaded = bronze_frame(raw_folder_frames(spark, landing, "yellow_tripdata_*.parquet")).select(*cols)
    assert _same(loaded, months.select(*cols))
    # a month's name is a constant of its scan, not taken from a path for every row
    assert "substring_index" not in loaded._jdf.queryExecution().optimizedPlan().toString()


def test_a_small_state_is_kept_by_few_tasks(spark, scratch):
    raw = write_raw_folder(scratch)
    B.start_bronze_stream(spark, raw, f"{scratch}/bronze", f"{scratch}/ck").awaitTermination()
    silver = silver_frame(B.bronze_as_stream(spark, f"{scratch}/bronze"), read_zone_csv(spark, f"{raw}/taxi_zone_lookup.csv"))
    with session_setting(spark, "spark.sql.shuffle.partitions", 40):
        S.start_demand_stream(silver, Lakehouse(spark, scratch), f"{scratch}/ck-demand").awaitTermination()
        S.start_pickups_per_hour(silver, f"{scratch}/hours", f"{scratch}/ck-hours").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    for query in ("demand", "hours"):
        assert len([p for p in os.listdir(f"{scratch}/ck-{query}/state/0") if p.isdigit()]) == S.STATE_TASKS
