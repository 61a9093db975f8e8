"""Exact top-k search by inner product over quantised vectors.

Vectors become integers. Queries and candidates meet in cells of bounded size.
A cell holds its candidates dimension by dimension and adds up the scores a
block of dimensions at a time. What the remaining dimensions can still change is
bounded by the product of their lengths (Cauchy-Schwarz); candidates that can no
longer reach a query's k-th best score leave before the next block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import importable, quoted

#: Candidates and queries that meet in one cell.
CANDIDATES, QUERIES = 16384, 32768
#: Queries of a cell whose first scores are held at a time.
HELD = 128
#: Dimensions added at a time.
BLOCK = 8


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False))


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def best_in_cell(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query id, candidate id, score) of each query's k best candidates with another id; ties to smaller ids."""
    dims = np.argsort(-(candidates.astype(float) ** 2).sum(axis=0), kind="stable")
    queries, whole = queries[:, dims].astype(np.int64), np.ascontiguousarray(candidates[:, dims].T)
    columns = whole.astype(float)
    edges = list(range(0, len(dims), BLOCK))

    def remaining(x: np.ndarray) -> np.ndarray:
        """Length of what lies behind each block; x has one dimension per row."""
        mass = np.add.reduceat(x**2, edges, axis=0)
        return np.sqrt(np.maximum(0, mass[::-1].cumsum(axis=0)[::-1] - mass)) * (1 + 1e-9)

    query_rest, rest = remaining(queries.T.astype(float)), remaining(columns)
    found = []
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        if q % HELD == 0:
            first = queries[q : q + HELD, :BLOCK].astype(float) @ columns[:BLOCK]
        alive = np.flatnonzero(ids != own)
        score = first[q % HELD, alive]
        for b, at in enumerate(edges):
            if b:
                score = score + query[at : at + BLOCK].astype(float) @ columns[at : at + BLOCK, alive]
            if len(alive) > k:
                slack = query_rest[b, q] * rest[b, alive] + 1e-9 * np.abs(score) + 1e-3
                floor = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                stay = score + slack >= floor
                alive, score = alive[stay], score[stay]
        exact = query @ whole[:, alive].astype(np.int64)
        for i in np.lexsort((ids[alive], -exact))[:k]:
            found.append((own, ids[alive[i]], exact[i]))
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the k highest inner products of each row that is_query holds for.

    Every row is a candidate for all queries but those with its own id. Equal
    scores go to the smaller id. Vectors that are null or hold null or
    non-finite components take no part; vectors of different lengths are never
    compared. A row that repeats is a candidate each time. Queries without
    candidates have no rows. Sums must fit 64-bit integers. Ids are integers.
    """
    vector = quoted(vector_column)
    rows = vectors.where(usable(vector) & quoted(id_column).isNotNull()).select(
        quoted(id_column).cast("bigint").alias("id"), quantised(vector, scale).alias("v"), F.size(vector).alias("dims"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("place"),
    ).where("dims > 0")
    largest = F.max(F.array_max(F.transform("v", lambda x: F.greatest(x, -1 - x))))
    sizes = rows.agg(F.count("*"), F.count_if("asks"), largest).first()
    kind = next(name for name, bits in [("smallint", 15), ("int", 31), ("bigint", 64)] if (sizes[2] or 0) < 1 << bits)
    rows = rows.withColumn("v", F.col("v").cast(f"array<{kind}>"))
    across, down = -(-sizes[0] // CANDIDATES) or 1, -(-sizes[1] // QUERIES) or 1
    place = F.xxhash64("place")  # the row's place in the input spreads even equal rows evenly
    candidates = rows.withColumn("c", F.pmod(place, F.lit(across)).cast("int")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    asking = rows.where("asks").withColumn("q", F.pmod(place, F.lit(down)).cast("int")).withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))

    def cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            found = best_in_cell(np.stack(queries["v"]), queries["id"].to_numpy(), np.stack(candidates["v"]), candidates["id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype("int64")

    keys = ["dims", "q", "c"]
    met = importable(asking).select(*keys, "id", "v").groupBy(*keys).cogroup(candidates.select(*keys, "id", "v").groupBy(*keys))
    best = met.applyInPandas(cell, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
