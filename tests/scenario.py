"""Two small monthly raw files and a zone lookup, with trips made up for the tests.

November has the older columns; February adds the district fee. The comments
say what each trip is for; `VALID` of them pass the Silver rules.
"""

import csv
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

COLUMNS = "start end riders miles origin target fare tip total fee".split()
TRIPS = {
    "2024-11": [
        ("2024-11-04 07:10:30", "2024-11-04 07:31:05", 1, 3.2, 10, 20, 18.50, 2.0, 24.00),
        ("2024-11-04 07:45:00", "2024-11-04 07:52:00", 2, 1.0, 10, 20, 8.25, 0.0, 11.25),
        ("2024-11-09 23:58:00", "2024-11-10 00:20:00", 1, 9.4, 40, 30, 36.00, 5.0, 47.50),  # across midnight
        ("2024-11-11 10:00:00", "2024-11-11 10:09:00", None, 1.1, 10, 20, 7.00, 0.0, 9.50),  # riders unknown
        ("2024-11-12 16:30:00", "2024-11-12 16:44:00", 1, 2.2, 20, 10, 11.00, 0.0, -12.00),  # refund
    ],
    "2025-02": [
        ("2025-02-12 07:05:00", "2025-02-12 07:15:00", 1, 1.5, 20, 10, 9.00, 1.5, 15.00, 0.75),
        ("2025-02-12 07:05:00", "2025-02-12 07:15:00", 1, 1.5, 20, 10, 9.00, 1.5, 15.00, 0.75),  # published twice
        ("2025-02-12 07:20:00", "2025-02-12 07:40:00", 3, 2.5, 10, 20, 14.00, 0.0, 19.25, 0.75),
        ("2025-02-14 12:00:00", "2025-02-14 12:30:00", 1, 6.0, 30, 77, 25.00, 4.0, 33.00, 0.0),  # target not in the lookup
        ("2025-02-14 12:10:00", "2025-02-14 12:25:00", 1, 2.0, 77, 10, 12.00, 0.0, 16.00, 0.75),  # origin not in the lookup
        ("2025-02-15 08:00:00", "2025-02-15 08:20:00", 1, 0.0, 10, 20, 5.00, 0.0, 8.00, 0.75),  # no distance
        ("2025-02-16 09:00:05", "2025-02-16 09:00:50", 1, 0.3, 10, 10, 4.00, 0.0, 7.00, 0.75),  # within one minute
    ],
}
ROWS, VALID = 12, 8
ZONES = [(10, "Manhattan", "Harbour"), (20, "Manhattan", "Old Mill"), (30, "Bronx", "Ridge"), (40, "Queens", "Airfield")]


def file_name(month: str) -> str:
    return f"yellow_tripdata_{month}.parquet"


def month_table(month: str) -> pa.Table:
    """The trips of one month in that month's raw columns."""
    t = {name: list(values) for name, values in zip(COLUMNS, zip(*TRIPS[month]))}
    n = len(t["start"])
    times = {k: pa.array([datetime.fromisoformat(x) for x in t[k]], pa.timestamp("us")) for k in ("start", "end")}
    real = {k: pa.array(t[k], pa.float64()) for k in ("riders", "miles", "fare", "tip", "total", "fee") if k in t}
    raw = {
        "VendorID": pa.array([2] * n), "tpep_pickup_datetime": times["start"], "tpep_dropoff_datetime": times["end"],
        "passenger_count": real["riders"], "trip_distance": real["miles"],
        "PULocationID": pa.array(t["origin"]), "DOLocationID": pa.array(t["target"]), "payment_type": pa.array([1] * n),
        "fare_amount": real["fare"], "tip_amount": real["tip"], "tolls_amount": pa.array([0.0] * n),
        "total_amount": real["total"], "congestion_surcharge": pa.array([2.5] * n),
    }
    return pa.table(raw | ({"cbd_congestion_fee": real["fee"]} if "fee" in real else {}))


def write_raw_folder(folder: str, months=tuple(TRIPS)) -> str:
    """Write the months' files and the zone CSV to folder/raw and return that path."""
    raw = os.path.join(folder, "raw")
    os.makedirs(raw, exist_ok=True)
    for month in months:
        pq.write_table(month_table(month), os.path.join(raw, file_name(month)))
    with open(os.path.join(raw, "taxi_zone_lookup.csv"), "w", newline="") as out:
        csv.writer(out).writerows([("LocationID", "Borough", "Zone", "service_zone"), *((*z, "Core Zone") for z in ZONES)])
    return raw
