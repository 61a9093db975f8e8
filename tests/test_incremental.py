"""Incremental Gold against a full rebuild, while made-up raw files come, change and go."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.scenario import ZONES, file_name, month_table
from tripflow.plans import gold as G
from tripflow.plans import incremental as I
from tripflow.plans.bronze import bronze_frame, raw_folder_frames
from tripflow.plans.silver import silver_frame
from tripflow.settings import Settings
from tripflow.sources.layers import Lakehouse


def zone_table(spark, zones=ZONES):
    return spark.createDataFrame([(*z, "Core Zone") for z in zones], "LocationID long, Borough string, Zone string, service_zone string")


def stored(lake):
    return {name: [tuple(r) for r in G.read_gold(lake, name).collect()] for name in G.GOLD_TABLES}


def rebuilt(spark, raw, zones):
    silver = silver_frame(bronze_frame(raw_folder_frames(spark, raw, Settings().raw_pattern)), zones)
    return {name: [tuple(r) for r in table.collect()] for name, table in G.gold_frames(silver).items()}


def test_changed_files_alone_are_read(spark, scratch, monkeypatch):
    raw, lake = os.path.join(scratch, "raw"), Lakehouse(spark, os.path.join(scratch, "lake"))
    os.mkdir(raw)
    nov, feb = (month_table(m) for m in ("2024-11", "2025-02"))
    december = nov.set_column(nov.schema.get_field_index("fare_amount"), "fare_amount", pc.add(nov["fare_amount"], 1.0))

    def put(month: str, table: pa.Table, time: int) -> None:
        path = os.path.join(raw, file_name(month))
        pq.write_table(table, path)
        os.utime(path, (time, time))

    def refresh(zones):
        done = I.refresh_gold(lake, raw, zones)
        assert stored(lake) == rebuilt(spark, raw, zones)
        return {what: [n[-15:-8] for n in names] for what, names in done.items()}

    zones = zone_table(spark)
    with pytest.raises(FileNotFoundError):
        I.refresh_gold(lake, raw, zones)
    put("2024-11", nov, 1_700_000_000)
    put("2025-02", feb, 1_700_000_000)
    assert refresh(zones) == {"read": ["2024-11", "2025-02"], "kept": [], "withdrawn": []}
    assert refresh(zones) == {"read": [], "kept": ["2024-11", "2025-02"], "withdrawn": []}
    put("2024-12", december, 1_700_000_100)  # added
    put("2025-02", feb.slice(2), 1_700_000_100)  # published anew
    assert refresh(zones) == {"read": ["2024-12", "2025-02"], "kept": ["2024-11"], "withdrawn": []}
    os.rename(os.path.join(raw, file_name("2024-11")), os.path.join(scratch, "gone"))
    put("2024-12", nov, 1_700_000_200)  # as many rows, other values
    assert refresh(zones) == {"read": ["2024-12"], "kept": ["2025-02"], "withdrawn": ["2024-11"]}
    # other names and a repeated id apply to trips of unchanged files too
    assert refresh(zone_table(spark, [*ZONES[1:], (10, "Queens", "Quay"), (10, "Manhattan", "Pier")]))["read"] == []

    earlier, publish = stored(lake), Lakehouse._publish

    def failing(self, table, staging):
        if table == "gold/gold_top_routes":
            raise OSError("made up: the last table can't be published")
        return publish(self, table, staging)

    put("2025-03", feb, 1_700_000_300)
    monkeypatch.setattr(Lakehouse, "_publish", failing)
    with pytest.raises(OSError):
        I.refresh_gold(lake, raw, zones)
    assert stored(lake) == earlier
    monkeypatch.undo()
    assert refresh(zones)["read"] == ["2025-03"]
