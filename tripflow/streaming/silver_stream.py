"""Continuous Silver, live hourly demand, per-file checks and windowed pickup counts.

Silver is stateless per row (rules, derivations, a broadcast join with the
fixed zone lookup), so it streams into a file sink, which with its checkpoint
is exactly-once across restarts.  The aggregations keep their state in the
checkpoint; their complete result replaces a small stored table after every
micro-batch, so a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.numeric import round_ratio, scaled_units
from tripflow.functions.time import hour_start, utc_instant
from tripflow.operators.rules import kept_flag
from tripflow.plans.profiles import reconciliation_from_counts
from tripflow.plans.silver import silver_frame
from tripflow.settings import DEFAULT, Settings
from tripflow.sources.layers import Lakehouse, session_setting

#: Tasks that keep the state of an aggregation. States hold a row per hour or file, however many trips there are.
STATE_TASKS = 8


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def start_silver_stream(
    bronze_rows: DataFrame,
    zones: DataFrame,
    silver_dir: str,
    checkpoint_dir: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean and enrich appended Bronze rows into Silver, exactly once."""
    silver = silver_frame(bronze_rows, zones, settings)
    writer = silver.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start(silver_dir)


def _start_aggregation(state: DataFrame, writer, checkpoint_dir: str, available_now: bool, *target: str) -> StreamingQuery:
    """Start a stream that keeps a small state; one that continues from a checkpoint keeps its number of tasks."""
    spark, setting = state.sparkSession, "spark.sql.shuffle.partitions"
    with session_setting(spark, setting, min(STATE_TASKS, int(spark.conf.get(setting)))):
        return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now).start(*target)


def _replace_each_batch(lake: Lakehouse, table: str, finish):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # one small file, but the state's partitions are read side by side, not by the task that writes it
        lake.overwrite(table, finish(batch).repartition(1))

    return write


def start_demand_stream(
    silver_rows: DataFrame, lake: Lakehouse, checkpoint_dir: str, table: str = "gold/gold_demand_by_hour", available_now: bool = True
) -> StreamingQuery:
    """Keep the hourly demand table current; every row counts, however late it arrives."""
    units = scaled_units(F.col("fare_amount"))
    state = silver_rows.groupBy("pickup_hour", "congestion_era").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(units).alias("_fare_units"), F.count(units).alias("_fares")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "pickup_hour",
            "congestion_era",
            "trips",
            round_ratio(F.col("_fare_units"), F.col("_fares"), 2, shift=-2).alias("avg_fare"),
        )

    writer = state.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(lake, table, finish))
    return _start_aggregation(state, writer, checkpoint_dir, available_now)


def start_file_checks_stream(
    bronze_rows: DataFrame,
    lake: Lakehouse,
    checkpoint_dir: str,
    table: str = "file_checks",
    max_removed_share: float = DEFAULT.max_removed_share,
    available_now: bool = True,
) -> StreamingQuery:
    """Per arrived file: Bronze rows, rows passing the Silver rules, removed share and a limit flag.

    The state holds two counts per file, bounded by the number of files.
    """
    state = bronze_rows.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(kept_flag()).alias("kept_rows")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return reconciliation_from_counts(batch, max_removed_share)

    writer = state.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(lake, table, finish))
    return _start_aggregation(state, writer, checkpoint_dir, available_now)


def beyond_file_month() -> Column:
    """Whether a pickup lies after the month that its file covers, which only a wrong clock can cause.

    The month is the yyyy-mm in `_source_file`; without one, no pickup does.
    """
    month = F.regexp_extract("_source_file", r"(\d{4}-\d{2})", 1)
    after = F.add_months(F.try_to_date(F.concat(month, F.lit("-01"))), 1)
    return F.coalesce(F.col("pickup_datetime") >= after, F.lit(False))


def future_pickups(silver_rows: DataFrame) -> DataFrame:
    """Trips per file that the hourly windows leave out because they lie beyond the file's month."""
    return silver_rows.where(beyond_file_month()).groupBy("_source_file").agg(F.count(F.lit(1)).alias("trips"))


def start_future_pickups(
    silver_rows: DataFrame, lake: Lakehouse, checkpoint_dir: str, table: str = "future_pickups", available_now: bool = True
) -> StreamingQuery:
    """Keep a table of future_pickups() current, beside the hourly windows that lack these trips."""
    state = future_pickups(silver_rows)
    writer = state.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(lake, table, lambda batch: batch))
    return _start_aggregation(state, writer, checkpoint_dir, available_now)


def start_pickups_per_hour(
    silver_rows: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Trips per one-hour pickup window, each window emitted once the watermark passes it.

    The watermark trails the latest pickup seen by `lateness`.  A window is
    written once the watermark passes its end and is never reopened: a row
    behind the watermark of the previous micro-batch is dropped.  (Spark
    applies the drop one micro-batch after the watermark moves, so a row only
    slightly behind the newest watermark may still count in a window that is
    still open.)  Pickups beyond their file's month would close every window up
    to their wrong time, so they are left out; start_future_pickups() counts them.
    """
    if "_source_file" in silver_rows.columns:
        silver_rows = silver_rows.where(~beyond_file_month())
    events = silver_rows.select(
        utc_instant(F.col("pickup_datetime")).alias("_event"), hour_start(F.col("pickup_datetime")).alias("window_start")
    )
    counts = (
        events.withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour"), "window_start")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "trips")
    )
    writer = counts.writeStream.format("parquet").outputMode("append")
    return _start_aggregation(counts, writer, checkpoint_dir, available_now, out_dir)
