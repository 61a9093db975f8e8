"""Aggregation helpers: ordered top-k, top-k per group and exact quantiles.

All of them aggregate first, so the rows that are sorted or windowed are
groups (routes, boroughs, duration values), never raw trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in the given total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str) -> DataFrame:
    """Rows ranked 1..k within each group, no shared ranks.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each group ships at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).filter(F.col(rank_col) <= k)


def exact_lower_quantiles(
    df: DataFrame, group: list[str], value: str, quantiles: dict[str, float], count_col: str = "n"
) -> DataFrame:
    """For each group and q: the smallest value v with at least q * n rows <= v.

    Computed from the (group, value) histogram - one row per distinct value,
    not per trip - with a running count per group.  The comparison
    ``cum * den >= num * n`` is done in integers, so q * n is exact.  Suited to
    columns with a bounded set of values, such as whole minutes.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*group)
    hist = hist.select(
        *group,
        value,
        F.sum("_c").over(w_run).alias("_cum"),
        F.sum("_c").over(w_all).alias("_n"),
    )
    aggs = [F.max("_n").alias(count_col)]
    for name, q in quantiles.items():
        frac = Fraction(str(q))
        reached = F.col("_cum") * F.lit(frac.denominator) >= F.col("_n") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return hist.groupBy(*group).agg(*aggs)


#: Rows that one task takes when whole trip records are compared.
ROWS_PER_TASK = 500_000


def together_by(df: DataFrame, rows: int, columns: Sequence[str]) -> DataFrame:
    """df, which has about `rows` rows, with equal values of the columns in one of enough equal partitions.

    Grouping it by these and any further columns needs no other shuffle, and the
    hash table of a task stays the same size however long df is.
    """
    return df.repartition(rows // ROWS_PER_TASK + 1, *columns)
