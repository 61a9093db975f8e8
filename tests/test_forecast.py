"""The demand forecast on a few made-up trips, worked out by hand."""

from datetime import datetime

from tripflow.plans.analyses import counterfactual_demand_forecast


def test_stray_dates_add_neither_days_nor_trips(spark):
    nov, jan = "yellow_tripdata_2024-11.parquet", "yellow_tripdata_2025-01.parquet"
    pickups = [
        (datetime(2024, 11, 4, 8), nov), (datetime(2024, 11, 4, 8), nov), (datetime(2024, 11, 11, 8), nov),  # 3 trips on 2 Mondays
        (datetime(2002, 12, 30, 8), nov),  # a Monday, but by a wrong clock
        (datetime(2025, 1, 6, 8), jan), (datetime(2025, 1, 13, 8), jan), (datetime(2025, 1, 20, 8), jan),  # 3 Mondays
    ]
    rows = [(t, f, "Manhattan", "Monday", 8, "before" if t.year < 2025 else "after") for t, f in pickups]
    silver = spark.createDataFrame(
        rows, "pickup_datetime timestamp_ntz, _source_file string, pickup_borough string, pickup_day_of_week string, pickup_hour long, congestion_era string"
    )
    (row,) = counterfactual_demand_forecast(silver).collect()
    assert (row.before_days, row.after_days, row.before_trips, row.actual_trips) == (2, 3, 3, 3)
    assert (row.forecast_trips, row.difference, row.pct_change) == (4.5, -1.5, -33.3)
