"""Single layer jobs on a lakehouse that is already there, and the jobs' parameters."""

import os

import pytest

from tests.scenario import ROWS, VALID, ZONES, write_raw_folder
from tripflow import __main__ as cli
from tripflow import entrypoints as E
from tripflow.plans import reports as R


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """A refreshed lakehouse, the raw folder it came from, and a folder with nothing but the zone table."""
    work = str(tmp_path_factory.mktemp("existing"))
    raw, root, tables = write_raw_folder(work), f"{work}/lake", f"{work}/tables"
    zones = spark.createDataFrame([(*z, "Core Zone") for z in ZONES], "LocationID long, Borough string, Zone string, service_zone string")
    zones.write.parquet(f"{tables}/taxi_zones.parquet")
    files = {"raw_dir": raw, "zone_csv": f"{raw}/taxi_zone_lookup.csv"}
    rows = {r.table_name: r.rows for r in E.gated_refresh_rows(spark, tables, root, max_removed_share=0.6, **files).collect()}
    return tables, root, files, rows


def contents(root):
    return sorted((os.path.join(at, f), os.path.getmtime(os.path.join(at, f))) for at, _, files in os.walk(root) for f in files)


def test_refresh_reports_every_table(stored):
    gold = {"gold_congestion_impact": 2, "gold_demand_by_hour": 4, "gold_revenue_by_borough": 4, "gold_top_routes": 3}
    assert stored[3] == {"bronze": ROWS, "silver": VALID, **gold, "total": ROWS + VALID + 13}


def test_the_limit_is_a_parameter(spark, stored):
    tables, _, files, _ = stored
    rows = E.gated_refresh(spark, tables, max_removed_share=0.1, **files).collect()
    assert {r.layer for r in rows} == {"bronze", "silver"} and [r.check_name for r in rows if r.blocking and not r.passed] == ["silver_reconciles_with_bronze"]


def test_layers_are_built_from_what_is_stored(spark, stored):
    tables, root, *_ = stored
    assert E.silver_build(spark, tables, root=root).count() == VALID
    assert {r.table_name: r.rows for r in E.gold_build(spark, tables, root=root).collect()}["gold_top_routes"] == 3
    assert {r.rows for r in E.gold_snapshot_export(spark, tables, root=root).collect()} == {2, 3, 4}
    assert all(r.same_rows for r in E.gold_snapshot_roundtrip(spark, tables, root=root).collect())
    rejected = E.silver_quarantine(spark, tables, root=root).collect()
    assert sorted(r.failed_rules for r in rejected) == [["distance_positive"], ["duration_1_to_1440"], ["passengers_1_to_6"], ["total_positive"]]


def test_reading_jobs_write_nothing(spark, stored):
    tables, root, *_ = stored
    E.gold_snapshot_export(spark, tables, root=root)
    before = contents(root)
    assert {r.view_name: r.row_count for r in E.layer_read(spark, tables, root=root).collect()}["silver"] == VALID
    assert E.gold_snapshot_read(spark, tables, "gold_top_routes", root=root).count() == 3
    assert [tuple(r) for r in E.layer_count_verification(spark, tables, {"bronze": ROWS}, root=root).collect()] == [("bronze", ROWS, ROWS, True), ("silver", None, VALID, False)]
    counted = {t: tuple(E.violation_count(spark, tables, c, t, root).first()) for t, c in (
        ("bronze", "total_amount <= 0"), ("silver", "total_amount <= 0"), ("gold_top_routes", "trips > 1"), ("silver", "dropoff_zone = 'x'"))}
    assert counted == {"bronze": (ROWS, 1, False), "silver": (VALID, 0, True), "gold_top_routes": (3, 2, False)}
    assert contents(root) == before
    with pytest.raises(ValueError, match="gold_top_routes"):
        E.violation_count(spark, tables, table="nowhere", root=root)


def test_route_labels(spark, stored):
    tables, root, *_ = stored
    labelled = R.route_labels(E.G.read_gold(E.Lakehouse(spark, root), "gold_top_routes"))
    assert labelled.columns == ["From", "To", "Trips", "Avg fare ($)"]
    assert [tuple(r) for r in labelled.collect()] == [("Harbour", "Old Mill", 3, 13.58), ("Old Mill", "Harbour", 2, 9.0), ("Airfield", "Ridge", 1, 36.0)]


def test_command_line_takes_parameters(spark, stored, capsys):
    tables, root, *_ = stored
    cli.main(["violation_count", tables, "--root", root, "--set", "condition=trip_duration_min >= 20", "--set", "table=silver"])
    assert "|8   |4         |false |" in capsys.readouterr().out
    assert cli.parameter("max_removed_share=0.6") == ("max_removed_share", 0.6)
    with pytest.raises(SystemExit):
        cli.main(["violation_count", tables, "--set", "limit=3"])


def test_rule_checks_count_every_violation(spark, data_dir):
    bronze = E.standardise(E.bronze_of(E.sources(spark, f"{data_dir}/odd")), "2025-01-01 00:00:00").toPandas()
    bad = {r.check_name: r.metrics["bad_rows"] for r in E.checks_silver_dirty(spark, f"{data_dir}/odd").collect()}
    assert bad["silver_no_negative_fares"] == ((bronze["fare_amount"] <= 0) | (bronze["total_amount"] <= 0)).sum() > 0
    minutes = bronze["trip_duration_min"]
    assert bad["silver_valid_durations"] == (~minutes.between(1, 1440)).sum() > 0
