"""Jobs without check SQL, against brute-force computations with pandas and pyarrow."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tripflow import entrypoints as E


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _pdf(folder, table):
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


def test_zone_lookup_quality(spark, folder):
    z = _pdf(folder, "taxi_zones")
    got = {r.LocationID: r for r in E.zone_lookup_quality(spark, folder).collect()}
    ids_per_name = z.dropna(subset=["Zone"]).groupby("Zone")["LocationID"].nunique()
    shared = set(ids_per_name[ids_per_name > 1].index)
    for loc, g in z.groupby("LocationID"):
        r = got[loc]
        assert r.lookup_rows == len(g)
        assert r.boroughs == sorted(g["Borough"].dropna().unique())
        assert r.zone_shared == any(n in shared for n in g["Zone"].dropna())
        assert r.null_zone == bool(g["Zone"].isna().any())
        assert r.name_has_outer_blank == any(n != n.strip() for n in g["Zone"].dropna())
    assert len(got) == z["LocationID"].nunique()


def _schemas(folder):
    out = {}
    for t in ("yellow_trips_legacy", "yellow_trips"):
        schema = pq.read_schema(os.path.join(folder, f"{t}.parquet"))
        files = _pdf(folder, t)["source_file"].unique()
        cols = [(f.name, {"int64": "bigint", "double": "double", "string": "string", "large_string": "string"}.get(str(f.type), "timestamp_ntz")) for f in schema if f.name != "source_file"]
        for name in files:
            out[name] = cols
    return out


def test_raw_schemas_and_check(spark, folder):
    schemas = _schemas(folder)
    rows = E.profile_raw_schemas(spark, folder).collect()
    assert {(r.file_name, r.position, r.column_name, r.data_type) for r in rows} == {
        (f, i, n, t) for f, cols in schemas.items() for i, (n, t) in enumerate(cols, 1)
    }
    lower = {f: {n.lower(): t for n, t in cols} for f, cols in schemas.items()}
    for r in rows:
        assert r.same_in_all_files == all(c.get(r.column_name.lower()) == r.data_type for c in lower.values())
    check = {r.file_name: r for r in E.raw_schema_check(spark, folder).collect()}
    changing = sorted({n for c in lower.values() for n, t in c.items() if len({o.get(n) for o in lower.values()} - {None}) > 1})
    for f in schemas:
        assert check[f].missing_columns == []
        assert check[f].type_changes == sorted(n for n in changing if n in lower[f])
        assert check[f].valid


def test_raw_file_rows(spark, folder):
    listing = _pdf(folder, "raw_files")
    pattern = r"^yellow_tripdata_[^/]*\.parquet$"
    files = sorted(n for n in listing["file_name"] if pd.Series([n]).str.match(pattern).iloc[0])
    counts = pd.concat([_pdf(folder, t)["source_file"] for t in ("yellow_trips_legacy", "yellow_trips")]).value_counts()
    got = [(r.file_name, r.rows) for r in E.profile_raw_files(spark, folder).collect()]
    assert got == [(f, int(counts.get(f, 0))) for f in files]


def test_column_profile(spark, folder):
    legacy, current = _pdf(folder, "yellow_trips_legacy"), _pdf(folder, "yellow_trips")
    current = current.rename(columns={"Airport_fee": "airport_fee"})
    bronze = pd.concat([legacy, current], ignore_index=True)
    got = {r.column_name: r for r in E.column_profile(spark, folder).collect()}
    for c in bronze.columns:
        if c == "source_file":
            continue
        s = bronze[c]
        values = s.dropna()
        if values.dtype.kind == "f":
            values = values + 0.0  # -0.0 and 0.0 are one value
        r = got[c]
        assert r.rows == len(bronze) and r.non_null == s.notna().sum(), c
        assert r.distinct_values == values.nunique(), c
    assert got["_source_file"].distinct_values == bronze["source_file"].nunique()


def test_fee_did_effect(spark, folder):
    silver = E.silver_of(E.sources(spark, folder)).select("pickup_borough", "congestion_era", "fare_amount", "trip_duration_min").toPandas()
    silver = silver[silver["pickup_borough"].notna()]
    silver["grp"] = np.where(silver["pickup_borough"] == "Manhattan", "focus", "other")
    means = silver.groupby(["grp", "congestion_era"])[["fare_amount", "trip_duration_min"]].mean()
    for r in E.fee_did_effect(spark, folder).collect():
        m = means[r.metric]
        want = (m["focus", "after"] - m["focus", "before"]) - (m["other", "after"] - m["other", "before"])
        assert r.focus_before == pytest.approx(m["focus", "before"], rel=1e-12)
        assert r.did == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_report_headline_lists_gold(spark, folder):
    gold = E.gold_congestion_impact(spark, folder).collect()
    head = E.report_headline(spark, folder).collect()
    measures = ["trips", "avg_fare", "avg_tip", "avg_distance", "avg_duration_min", "avg_congestion_fee"]
    assert [(r.congestion_era, r.measure, r.value) for r in head] == [
        (g.congestion_era, m, None if g[m] is None else float(g[m])) for g in gold for m in measures
    ]
