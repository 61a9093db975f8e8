"""Vector search and vector near-duplicates against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import vector_dedup, vector_topk

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"
ODD = [(9001, None, 1, 0), (9002, [float("nan")] * 16, 1, 0), (9003, [None] * 16, 1, 0), (9004, [0.0] * 16, 1, 0), (9005, [1.0] * 16, None, 0), (9006, [], 1, 0)]


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "CANDIDATES", 100)
    monkeypatch.setattr(vector_topk, "QUERIES", 5)
    x = np.random.default_rng(1).normal(size=(400, 16)).astype("float32")
    x[7] = x[8] = x[9]  # ties
    rows = [(i, v.tolist(), 1, 0) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows + ODD[:3] + ODD[5:], SCHEMA)
    got = {(r.query_id, r.rank): (r.id, r.score) for r in vector_topk.top_k(df, F.col("vec_id") % 20 == 0).collect()}
    q = np.floor(x.astype(float) * 256).astype(int)
    want = {}
    for i in range(0, 400, 20):
        scores = q @ q[i]
        best = [j for j in np.lexsort((range(400), -scores)) if j != i][:5]
        want |= {(i, rank): (j, scores[j]) for rank, j in enumerate(best, 1)}
    assert got == want
    assert vector_topk.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_near_duplicates_find_the_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TARGET", 60)
    monkeypatch.setattr(vector_dedup, "MOST", 150)
    pick = np.random.default_rng(3)
    x = pick.normal(size=(500, 16))
    x[100:300] = x[0] + 0.15 * pick.normal(size=(200, 16))  # one dense group, larger than a shard
    x[300:320] = x[50]  # copies
    x[400:430] = x[330:360] + 0.1 * pick.normal(size=(30, 16))
    x, label = x.astype("float32").astype(float), np.arange(500) % 7 > 5
    df = spark.createDataFrame([(i, v.tolist(), int(k), 0) for i, (v, k) in enumerate(zip(x, label))] + ODD, SCHEMA)
    found, recall = vector_dedup.near_duplicates(df)
    got = {r.id: r for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    true = linked.sum(axis=1) - 1
    counted = np.array([got[i].n_links for i in range(500)])
    assert (counted <= true).all() and counted.sum() >= 0.9 * true.sum() and recall >= 0.9
    assert len(got) == 506 and all(got[i].component_id <= i and got[i].kept == (got[i].component_id == i) for i in got)
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in ODD)
    empty, recall = vector_dedup.near_duplicates(df.limit(0))
    assert empty.count() == 0 and recall == 1.0


def test_groups_equal_brute_force_on_chains_and_loose_groups(spark):
    pick = np.random.default_rng(5)
    angles = np.radians(np.concatenate(([0, 30, 15], 90 + 12 * pick.permutation(12))))  # two chains, out of order
    x = np.zeros((315, 64))
    x[:15, 0], x[:15, 1] = np.cos(angles), np.sin(angles)
    middle = np.append([0, 0], pick.normal(size=62))
    x[15:] = middle / np.linalg.norm(middle) + 0.32 / 8 * pick.normal(size=(300, 64))
    x = x.astype("float32").astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    group = np.arange(len(x))
    for _ in x:
        group = np.where(linked, group, len(x)).min(axis=1)
    df = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(x)], SCHEMA)
    got = {r.id: r for r in vector_dedup.near_duplicates(df)[0].collect()}
    assert [got[i].component_id for i in range(len(x))] == group.tolist()
    assert [got[i].kept for i in range(len(x))] == (group == np.arange(len(x))).tolist()


def test_links_of_loose_groups_are_counted(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TARGET", 150)
    pick = np.random.default_rng(1)
    middles = pick.normal(size=(4, 64))
    x = middles[pick.integers(0, 4, 1200)]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True) + 0.3 / 8 * pick.normal(size=x.shape)).astype("float32").astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum() - len(x)
    df = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(x)], SCHEMA)
    found = vector_dedup.near_duplicates(df)[0].agg(F.sum("n_links")).first()[0]
    assert 0.995 * true <= found <= true


def test_links_count_wherever_they_were_found(spark, monkeypatch):
    """A search that misses pairs in the first shard that they share, and finds them in a later one."""
    monkeypatch.setattr(vector_dedup, "TARGET", 40)
    monkeypatch.setattr(vector_dedup, "MOST", 120)
    pick = np.random.default_rng(8)
    middles = np.repeat(pick.normal(size=(60, 16)), 5, axis=0)
    x = (middles + 0.05 * pick.normal(size=middles.shape)).astype("float32").astype(float)
    searched = vector_dedup.within_range

    def forgetful(queries, x, *rest):
        q, r = searched(queries, x, *rest)
        seen = (np.abs(queries[q]).sum(axis=1) * 1e6).astype(int) + len(x)
        return q[seen % 3 > 0], r[seen % 3 > 0]

    monkeypatch.setattr(vector_dedup, "within_range", forgetful)
    df = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(x)], SCHEMA)
    got = {r.id: r.n_links for r in vector_dedup.near_duplicates(df)[0].collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert [got[i] for i in range(len(x))] == true.tolist()
