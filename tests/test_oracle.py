"""Each job against its check SQL: DuckDB over the same source tables and, where a query starts from Silver, over stored Silver.

Silver itself is tested on hand-worked trips in test_scenario.py.
"""

import datetime as dt
import os

import duckdb
import pytest

from tripflow import entrypoints as E
from tripflow.plans import analyses as A
from tripflow.plans import checks as C
from tripflow.plans import gold as G
from tripflow.plans import profiles as P
from tripflow.plans import reports as R
from tripflow.plans import revisions as V
from tripflow.plans.bronze import BRONZE_SQL
from tripflow.sources import raw as RAW

CASES = {
    "gold_build": (E.gold_build, G.GOLD_COUNTS_SQL),
    "layer_read": (E.layer_read, G.LAYER_VIEWS_SQL),
    "raw_file_discovery": (E.raw_file_discovery, RAW.DISCOVERY_SQL),
    "raw_trips_read": (E.raw_trips_read, RAW.RAW_FILE_SQL),
    "profile_raw_files": (E.profile_raw_files, P.RAW_FILE_ROWS_SQL),
    "violation_count": (E.violation_count, C.VIOLATION_COUNT_SQL),
    "layer_count_verification": (E.layer_count_verification, C.LAYER_COUNTS_SQL),
    "report_headline": (E.report_headline, R.HEADLINE_SQL),
    "report_era_change": (E.report_era_change, R.ERA_CHANGE_SQL),
    "gold_congestion_impact": (E.gold_congestion_impact, G.CONGESTION_IMPACT_SQL),
    "gold_demand_by_hour": (E.gold_demand_by_hour, G.DEMAND_BY_HOUR_SQL),
    "gold_revenue_by_borough": (E.gold_revenue_by_borough, G.REVENUE_BY_BOROUGH_SQL),
    "gold_top_routes": (E.gold_top_routes, G.TOP_ROUTES_SQL),
    "profile_rows_per_file": (E.profile_rows_per_file, P.ROWS_PER_FILE_SQL),
    "profile_nulls_per_file": (E.profile_nulls_per_file, P.NULLS_PER_FILE_SQL),
    "file_reconciliation": (E.file_reconciliation, P.FILE_RECONCILIATION_SQL),
    "file_count_drift": (E.file_count_drift, V.FILE_COUNT_DRIFT_SQL),
    "late_rows_by_file": (E.late_rows_by_file, P.LATE_ROWS_SQL),
    "duplicate_trip_report": (E.duplicate_trip_report, P.DUPLICATE_TRIPS_SQL),
    "profile_trips_by_era": (E.profile_trips_by_era, P.TRIPS_BY_ERA_SQL),
    "profile_top_boroughs": (E.profile_top_boroughs, P.TOP_BOROUGHS_SQL),
    "profile_fee_by_era": (E.profile_fee_by_era, P.FEE_BY_ERA_SQL),
    "profile_overall": (E.profile_overall, P.OVERALL_SQL),
    "silver_rejects_by_rule": (E.silver_rejects_by_rule, P.REJECTS_BY_RULE_SQL),
    "unmatched_zone_report": (E.unmatched_zone_report, P.UNMATCHED_ZONES_SQL),
    "duration_quantiles_by_era": (E.duration_quantiles_by_era, A.DURATION_QUANTILES_SQL),
    "duration_histogram_by_era": (E.duration_histogram_by_era, A.DURATION_HISTOGRAM_SQL),
    "borough_congestion_impact": (E.borough_congestion_impact, A.BOROUGH_IMPACT_SQL),
    "monthly_congestion_impact": (E.monthly_congestion_impact, A.MONTHLY_IMPACT_SQL),
    "daily_focus_trips": (E.daily_focus_trips, A.DAILY_FOCUS_SQL),
    "zone_demand_change": (E.zone_demand_change, A.ZONE_DEMAND_SQL),
    "speed_by_hour_era": (E.speed_by_hour_era, A.SPEED_SQL),
    "demand_by_weekday_hour": (E.demand_by_weekday_hour, A.WEEKDAY_HOUR_SQL),
    "borough_flows_by_era": (E.borough_flows_by_era, A.BOROUGH_FLOWS_SQL),
    "payment_mix_by_era": (E.payment_mix_by_era, A.PAYMENT_MIX_SQL),
    "tip_rate_by_borough_era": (E.tip_rate_by_borough_era, A.TIP_RATE_SQL),
    "airport_pickups_by_era": (E.airport_pickups_by_era, A.AIRPORT_PICKUPS_SQL),
    "fee_coverage_by_zone": (E.fee_coverage_by_zone, A.FEE_COVERAGE_SQL),
    "revenue_by_month_borough": (E.revenue_by_month_borough, A.REVENUE_MONTH_BOROUGH_SQL),
    "top_routes_by_era": (E.top_routes_by_era, A.TOP_ROUTES_BY_ERA_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in ("yellow_trips", "yellow_trips_legacy", "taxi_zones", "raw_files", "bronze_previous"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE VIEW bronze AS WITH {BRONZE_SQL} SELECT * FROM bronze")
    silver = str(tmp_path_factory.mktemp("silver") / "silver")
    E.silver_of(E.sources(spark, folder)).write.parquet(silver)
    con.execute(f"CREATE VIEW silver AS SELECT * FROM read_parquet('{silver}/*.parquet')")
    return folder, con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_check_sql(spark, tables, name):
    folder, con = tables
    job, query = CASES[name]
    df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    ref = con.execute(query)
    cols = [d[0] for d in ref.description]
    want = sorted((tuple(_norm(v) for v in r) for r in ref.fetchall()), key=_key)
    assert df.columns == cols
    assert got == want
