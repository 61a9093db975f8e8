"""Near-duplicate vectors by search in a flat proximity graph.

Vectors of a label go to the shards of their nearest pivots, several each, so
that shards overlap. Each shard links its vectors to near and far ones, pruned
so that no link is redundant; a vector's links from all its shards are united.
A greedy search from medoids, and from the vector itself where it is in the
shard, then widens over everything within range. The links found make groups;
within these, cosines in double precision verify and count each link, and a
brute-force audit measures how many links were found.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.frames import cut, importable, quoted, renewed
from tripflow.llm.vector_topk import usable

#: Vectors that a shard should hold, and that a task holds at most of one shard.
TARGET, MOST = 600, 3000
#: Shards that each vector joins.
OVERLAP = 4
#: Pivots that divide a shard in one pass.
PIVOTS = 64
#: Links of a vector within a shard, candidates for them, and steps of the greedy search.
DEGREE, POOL, STEPS = 16, 40, 6
#: Links followed together.
TOGETHER = 1 << 17
#: Vectors whose links the audit counts by brute force.
AUDITED = 1000


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    x = np.stack(vectors).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def pruned_graph(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Neighbours of each row, -1 where it has fewer than DEGREE.

    Candidates are the nearest rows and some random ones, nearest first. One is
    left out if a neighbour taken before is clearly closer to it than the row is.
    """
    n = len(x)
    cosine = x @ x.T
    np.fill_diagonal(cosine, -2)
    near = np.argpartition(-cosine, min(POOL, n - 1) - 1, axis=1)[:, :POOL] if n > 1 else np.zeros((n, 0), int)
    pool = np.hstack((near, np.random.default_rng(seed).integers(0, n, (n, DEGREE))))
    rows = np.arange(n)[:, None]
    pool = np.take_along_axis(pool, np.argsort(-cosine[rows, pool], axis=1, kind="stable"), axis=1)
    distance = np.sqrt(np.maximum(0, 2 - 2 * cosine[rows, pool]))
    open_ = (pool != rows) & (np.diff(pool, axis=1, prepend=-1) != 0)
    graph, taken = np.full((n, DEGREE), -1), np.zeros(n, int)
    for i in range(pool.shape[1]):
        row = np.flatnonzero(open_[:, i] & (taken < DEGREE))
        graph[row, taken[row]] = pool[row, i]
        taken[row] += 1
        between = np.sqrt(np.maximum(0, 2 - 2 * cosine[pool[row, i][:, None], pool[row]]))
        open_[row] &= 1.2 * between > distance[row]
    return graph


def both_ways(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every link of the graph in both directions, so that a row is found from all rows that it leads to.

    Row i leads to the second array's values from the first one's place i up to its next.
    """
    rows, places = np.nonzero(graph >= 0)
    ends, n = graph[rows, places], len(graph)
    pairs = np.unique(np.concatenate((rows * n + ends, ends * n + rows)))
    return np.searchsorted(pairs, np.arange(n + 1) * n), pairs % n


def within_range(queries: np.ndarray, x: np.ndarray, graph: tuple[np.ndarray, np.ndarray], own: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the rows found within the cosine; own has each query's place in x, or -1.

    Every query takes STEPS greedy steps, each from the nearest row it hasn't
    left yet, and then goes on from all rows in range until it meets no new one.
    """
    n, (starts, ends) = len(x), graph
    seen = np.full((len(queries), n), -2.0)
    left = np.zeros(seen.shape, bool)
    medoids = np.unique(np.concatenate(([int((x @ x.sum(axis=0)).argmax())], np.linspace(0, n - 1, min(n, 24)).astype(int))))
    seen[:, medoids] = queries @ x[medoids].T
    inside = np.flatnonzero(own >= 0)
    seen[inside, own[inside]] = 1.0

    def leave(query: np.ndarray, row: np.ndarray) -> None:
        left[query, row] = True
        first, size = starts[row], starts[row + 1] - starts[row]
        total = np.cumsum(size)
        # some rows have very many links, so the work is cut by links
        cuts = np.unique(np.concatenate(([0], np.searchsorted(total, np.arange(TOGETHER, total[-1], TOGETHER)), [len(row)])))
        for a, b in zip(cuts, cuts[1:]):
            by = np.repeat(query[a:b], size[a:b])
            ahead = ends[np.arange(len(by)) + np.repeat(first[a:b] - total[a:b] + size[a:b] + (total[a] - size[a]), size[a:b])]
            new = seen[by, ahead] == -2
            pairs = np.unique(by[new] * n + ahead[new])
            by, ahead = pairs // n, pairs % n
            seen[by, ahead] = np.einsum("pd,pd->p", queries[by], x[ahead])

    every = np.arange(len(queries))
    for _ in range(min(STEPS, n)):
        leave(every, np.where(left, -3, seen).argmax(axis=1))
    while len((ahead := np.nonzero((seen >= cosine) & ~left))[0]):
        leave(*ahead)
    return np.nonzero(seen >= cosine)


def smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n places, the smallest one that the links a-b lead to, its own included."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def links_counted(asking: pd.DataFrame, base: pd.DataFrame, cosine: float) -> np.ndarray:
    """For each asking vector, the others of its group in base that it links with, copies included.

    All rows are of one shard. A pair that shares several shards counts in the
    first of them, whichever of them it was found in.
    """
    shard, width = base["shard"].iloc[0], max(asking["shards"].map(len).max(), base["shards"].map(len).max())
    mine, theirs = (np.array([[*s, *[shard] * (width - len(s))] for s in x["shards"]]) for x in (asking, base))
    queries, x, copies = unit(asking["v"]), unit(base["v"]), base["copies"].to_numpy()
    counts, step = np.zeros(len(asking), np.int64), max(1, TOGETHER // len(base))
    for at in range(0, len(asking), step):
        part = slice(at, at + step)
        linked = queries[part] @ x.T >= cosine
        linked &= asking["component"].to_numpy()[part, None] == base["component"].to_numpy()
        linked &= asking["id"].to_numpy()[part, None] != base["id"].to_numpy()
        for earlier in mine[part].T:
            if (earlier < shard).any():
                for other in theirs.T:
                    linked &= (earlier[:, None] != other) | (earlier[:, None] >= shard)
        counts[part] = linked @ copies
    return counts


def divide(rows: DataFrame) -> DataFrame:
    """rows (label, id, v) with the column `shard`, once for each of the OVERLAP shards a vector joins.

    Pivots are drawn by hash and lie apart from each other, so a dense group
    isn't torn up. Shards that stay too large are divided again, until that no
    longer makes them smaller.
    """
    rows = rows.select("label", "id", "v", F.xxhash64("label").alias("shard"))
    done, before, limit = rows.limit(0), float("inf"), TARGET
    while True:
        sizes = rows.groupBy("shard").agg(F.count("*").alias("n"))
        largest = sizes.agg(F.max("n")).first()[0] or 0
        if largest <= limit or largest > 0.7 * before:
            return done.union(rows)
        sized = rows.join(sizes, "shard").select("label", "id", "v", "shard", "n")
        done = done.union(sized.where(F.col("n") <= limit).drop("n"))
        big = sized.where(F.col("n") > limit).withColumn("parts", F.ceil(F.col("n") / 20_000))
        before, limit = largest, MOST
        big = big.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        wanted = F.least(F.lit(PIVOTS), F.ceil(F.col("n") * OVERLAP / TARGET))
        draw = F.xxhash64(F.lit("pivot"), "id") / 2.0**64 + 0.5
        pivots = big.where(draw * F.col("n") < wanted).select("shard", "v", "id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

        def assign(members: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
            if members.empty:
                return members.assign(shard=[])[["label", "id", "v", "shard"]]
            apart = []
            if len(pivots):
                pivots = pivots.sort_values("id")
                for i, p in enumerate(points := unit(pivots["v"])):
                    if all(p @ points[j] < 0.7 for j in apart):
                        apart.append(i)
            if not apart:
                return members[["label", "id", "v", "shard"]]
            cosines = unit(members["v"]) @ points[apart].T
            nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :OVERLAP]
            names = pd.util.hash_array(pivots["id"].to_numpy()[apart]).astype("int64") ^ members["shard"].iloc[0]
            out = members.loc[members.index.repeat(nearest.shape[1]), ["label", "id", "v"]]
            return out.assign(shard=names[nearest.ravel()])

        keys = ["shard", "part"]
        met = importable(big).select("label", "id", "v", *keys).groupBy(*keys).cogroup(renewed(pivots).groupBy(*keys))
        schema = f"label {dict(rows.dtypes)['label']}, id bigint, v {dict(rows.dtypes)['v']}, shard bigint"
        rows = cut(met.applyInPandas(assign, schema).dropDuplicates(["id", "shard"]))


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> tuple[DataFrame, float]:
    """(id, n_links, component_id, kept) for every row of vectors, and the share of links that an audit found.

    Vectors link when their labels are equal and their cosine reaches the limit.
    n_links counts the other rows linked directly, component_id is the smallest
    id reachable over links, the row's own included, and kept marks the row that
    has it. Equal vectors of one label are searched once and counted each. Null
    vectors or labels, null or non-finite components and vectors of zeros link
    with nothing; neither do vectors of different lengths. Ids are integers.
    """
    vector, label = quoted(vector_column), quoted(label_column)
    rows = vectors.select(quoted(id_column).cast("bigint").alias("id"), vector.alias("v"), label.alias("label"))
    fit = usable(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    fit = F.coalesce(fit, F.lit(False))
    sort = F.concat_ws(" ", F.size("v"), F.col("label").cast("string"))  # vectors of one label and length meet
    once = cut(rows.where(fit).groupBy(sort.alias("label"), "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))

    sharded = divide(once.select("label", "id", "v"))
    joins = sharded.groupBy("id").agg(F.sort_array(F.collect_set("shard")).alias("shards"))
    sizes = sharded.groupBy("shard").agg(F.ceil(F.count("*") / MOST).alias("blocks"))
    members = sharded.join(sizes, "shard").join(joins, "id").join(once.select("id", "copies"), "id")
    members = cut(members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).select("shard", "block", "blocks", "id", "v", "copies", "shards"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "near": [ids[g[g >= 0]] for g in pruned_graph(unit(group["v"]))]})

    graph = importable(members).groupBy("shard", "block").applyInPandas(link, "id bigint, near array<bigint>")
    united = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def meeting(rows: DataFrame, task: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
        """task over every two blocks of a shard: the asking vectors and those that they may link with."""
        keys, all_blocks = ["shard", "block", "asking"], F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        asking = rows.withColumnRenamed("block", "asking").withColumn("block", all_blocks)
        base = renewed(rows.withColumn("asking", all_blocks))
        return cut(importable(asking).groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(task, schema))

    def search(asking: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or base.empty:
            return pd.DataFrame({"id": [], "root": []})
        asking, base = asking.sort_values("id"), base.sort_values("id")
        ids, asked = base["id"].to_numpy(), asking["id"].to_numpy()
        graph = np.full((len(ids), max(1, base["near"].map(len).max())), -1)
        for row, near in enumerate(base["near"]):
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            at = at[ids[at] == near]  # the others aren't in this shard
            graph[row, : len(at)] = at
        graph = both_ways(graph)
        own = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
        own = np.where(ids[own] == asked, own, -1)
        q, r = within_range(unit(asking["v"]), unit(base["v"]), graph, own, cosine)
        # one link to the smallest member of each group here keeps it together
        met = np.union1d(asked, ids)
        a, b = np.searchsorted(met, asked[q]), np.searchsorted(met, ids[r])
        return pd.DataFrame({"id": met, "root": met[smallest_reached(a, b, len(met))]})

    def count(asking: pd.DataFrame, base: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or base.empty:
            return pd.DataFrame({"id": [], "n": []})
        return pd.DataFrame({"id": asking["id"], "n": links_counted(asking, base, cosine)})

    found = meeting(members.select("shard", "block", "blocks", "id", "v").join(united, "id"), search, "id bigint, root bigint")
    groups = cut(connected_components(found.where("root != id").select(F.col("id").alias("a"), F.col("root").alias("b"))))
    grouped = members.join(groups, F.col("id") == F.col("node")).drop("node")
    links = meeting(grouped, count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    known = cut(once.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "label", "v", "copies", F.col("id").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ))
    recall = audit(known, cosine)
    alone = rows.where(~fit).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    linked = rows.where(fit).withColumn("label", sort).join(known, ["label", "v"]).select("id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))), recall


def audit(known: DataFrame, cosine: float) -> float:
    """Share of the true links of about AUDITED vectors that n_links counts; 1 if they have none.

    The vectors are drawn by hash and compared with all others.
    """
    total = known.count()
    draw = F.xxhash64(F.lit("audit"), "first") / 2.0**64 + 0.5
    drawn = known.where(draw * total < AUDITED).select("label", "v", "first", "n_links").toPandas()
    if drawn.empty:
        return 1.0
    sets = {key: (group["first"].to_numpy(), unit(group["v"])) for key, group in drawn.groupby("label")}

    def count(batches):
        for rows in batches:
            for key, group in rows.groupby("label"):
                if key in sets:
                    ids, x = sets[key]
                    linked = x @ unit(group["v"]).T >= cosine
                    yield pd.DataFrame({"first": ids, "n": linked @ group["copies"].to_numpy()})

    compared = importable(known).select("label", "v", "copies").mapInPandas(count, "first bigint, n bigint")
    true = compared.groupBy("first").agg(F.sum("n").alias("n")).toPandas()
    both = drawn.merge(true, on="first")
    wanted = (both["n"] - 1).clip(lower=0)
    return float(np.minimum(both["n_links"], wanted).sum() / wanted.sum()) if wanted.sum() else 1.0
