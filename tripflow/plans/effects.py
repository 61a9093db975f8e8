"""The fee's effect estimated from daily series and from resampled trips.

Spark counts trips by day or by value; what is left to estimate from is as small
as the calendar or the range of fares, whatever the number of trips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import scaled_units, unrounded_mean
from tripflow.plans.analyses import covered_dates
from tripflow.plans.attribution import METRICS
from tripflow.settings import DEFAULT, Settings

#: Weight of the squared weights against the squared gaps.
RIDGE = 0.01
#: Dates of a segment at least.
SEGMENT = 14


def mix_weights(series: np.ndarray, target: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Weights of the columns, at least 0 and 1 in sum, whose mix comes closest to the target.

    Minimises squared gaps plus ridge times squared weights, by an active set:
    the weights that aren't 0 are solved for exactly, one joins while that helps,
    and those that would fall below 0 leave.
    """
    squares = series.T @ series + ridge * np.eye(series.shape[1])
    pull = series.T @ target
    weights = np.zeros(len(pull))
    free = [int((squares.diagonal() / 2 - pull).argmin())]
    weights[free] = 1.0
    while True:
        system = np.ones((len(free) + 1, len(free) + 1))
        system[-1, -1] = 0.0
        system[:-1, :-1] = squares[np.ix_(free, free)]
        *best, level = np.linalg.solve(system, [*pull[free], 1.0])
        best, held = np.array(best), weights[free]
        if (best <= 0).any():
            low = np.flatnonzero(best <= 0)
            step = held[low] / (held[low] - best[low])
            weights[free] = held + step.min() * (best - held)
            gone = free.pop(int(low[step.argmin()]))
            weights[gone] = 0.0
            continue
        weights[free] = best
        slack = squares @ weights - pull + level  # 0 where a weight is free
        slack[free] = 0.0
        if slack.min() >= -1e-10 * (1 + abs(pull).max()):
            return weights
        free.append(int(slack.argmin()))


def synthetic_control(silver: DataFrame, bronze: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily focus-borough trips, and those expected from the mix of other zones that matched them before the fee.

    The calendar is every date of the months that Bronze's files cover. Each
    series is divided by its mean before the fee. Without such a mean or without
    other zones, no trips are expected.
    """
    zone = F.when(F.col("pickup_borough") != settings.focus_borough, F.col("pickup_location_id"))
    counts = silver.where("pickup_borough is not null").groupBy(F.to_date("pickup_datetime").alias("date"), zone.alias("zone")).agg(F.count("*").alias("trips"))
    dates = covered_dates(bronze).select("date", (F.col("date") >= F.lit(settings.fee_start[:10]).cast("date")).alias("after"))
    # zones x dates at most
    series = dates.join(counts, "date", "left").select("date", "after", F.coalesce("zone", F.lit(-1)).alias("zone"), F.coalesce("trips", F.lit(0)).alias("trips"))

    def expect(rows: pd.DataFrame) -> pd.DataFrame:
        after = rows.groupby("date")["after"].first()
        table = rows.pivot_table(index="date", columns="zone", values="trips", aggfunc="sum", fill_value=0).astype(float)
        focus, before = table.pop(-1) if -1 in table else pd.Series(0.0, table.index), ~after.to_numpy(bool)
        means = table[before].mean()
        others = table.loc[:, means > 0]
        expected = np.full(len(table), np.nan)
        if before.any() and (level := focus[before].mean()) > 0 and others.shape[1]:
            scaled = (others / means[means > 0]).to_numpy()
            expected = scaled @ mix_weights(scaled[before], focus[before].to_numpy() / level) * level
        return pd.DataFrame({
            "pickup_date": table.index, "congestion_era": np.where(before, "before", "after"), "trips": focus.astype("int64").to_numpy(),
            "expected_trips": pd.Series(expected).astype(object).where(~np.isnan(expected), None),
        })

    return series.groupBy().applyInPandas(expect, "pickup_date date, congestion_era string, trips long, expected_trips double")


def segments(values: np.ndarray, least: int = SEGMENT) -> list[tuple[int, int]]:
    """Cuts a series where that lowers the squared deviations from each segment's mean by more than a cut costs.

    A cut costs 2 v ln(n), v being half the mean squared step between
    neighbours. At a tie fewer cuts win, then earlier ones.
    """
    n = len(values)
    if n < 2 * least:
        return [(0, n)]
    x = values - values[0]
    price = np.mean(np.diff(x) ** 2) * np.log(n)
    total, squares = (np.concatenate(([0.0], np.cumsum(part))) for part in (x, x**2))
    cost, cuts, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for start in range(n - least, -1, -1):
        ends = np.arange(start + least, n + 1)
        sums = cost[ends] + price + squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        near = np.flatnonzero(sums <= sums.min() + 1e-9 * squares[n])
        best = near[np.lexsort((ends[near], cuts[ends[near]]))[0]]
        cost[start], after[start], cuts[start] = sums[best], ends[best], cuts[ends[best]] + 1
    found, at = [], 0
    while at < n:
        found.append((at, int(after[at])))
        at = int(after[at])
    return found


def change_points(silver: DataFrame, bronze: DataFrame, focus_borough: str = DEFAULT.focus_borough) -> DataFrame:
    """Segments of the daily series of focus-borough trips, mean fare and mean duration, each with its level.

    The calendar is every date of the months that Bronze's files cover. Dates
    without trips count as 0 trips and have no means.
    """
    days = silver.where(F.col("pickup_borough") == focus_borough).groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.count("*").alias("trips"), unrounded_mean(F.col("fare_amount")).alias("avg_fare"), unrounded_mean(F.col("trip_duration_min"), 0).alias("avg_duration_min")
    )
    days = covered_dates(bronze).join(days, "date", "left").withColumn("trips", F.coalesce("trips", F.lit(0)).cast("double"))
    series = days.unpivot("date", ["trips", "avg_fare", "avg_duration_min"], "metric", "value").where("value is not null")

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        dates, values = rows["date"].to_numpy(), rows["value"].to_numpy()
        found = [(rows["metric"].iloc[0], dates[a], dates[b - 1], b - a, values[a:b].mean()) for a, b in segments(values)]
        return pd.DataFrame(found, columns=["metric", "first_date", "last_date", "days", "level"])

    return series.groupBy("metric").applyInPandas(cut, "metric string, first_date date, last_date date, days long, level double")


def change_interval(silver: DataFrame, focus_borough: str = DEFAULT.focus_borough, resamples: int = 1000, seed: int = 7) -> DataFrame:
    """Change of the mean fare and duration in the focus borough, with a 95 % interval from resampled trips.

    A resample draws as many trips as each era has, with replacement. How often
    it draws each value is all that its mean depends on, so it is drawn from the
    number of trips of each value: the rows' order and division don't matter.
    """
    long = F.array(*(F.struct(F.lit(name).alias("metric"), scaled_units(F.col(name), scale).alias("units")) for name, scale in METRICS.items()))
    values = silver.where(F.col("pickup_borough") == focus_borough).select("congestion_era", F.inline(long)).where("units is not null")
    counts = values.groupBy("metric", "congestion_era", "units").agg(F.count("*").alias("n"))
    metrics = silver.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")

    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        metric, means, drawn = rows["metric"].iloc[0], {}, {}
        for era, part in rows.dropna(subset=["units"]).sort_values("units").groupby("congestion_era"):
            units, n = part["units"].to_numpy(float) / 10 ** METRICS[metric], part["n"].to_numpy("int64")
            means[era] = float(units @ n / n.sum())
            draw = np.random.default_rng([seed, era == "after", len(metric)])
            drawn[era] = np.array([draw.multinomial(n.sum(), n / n.sum()) @ units / n.sum() for _ in range(resamples)])
        row = {"metric": metric, "mean_before": means.get("before"), "mean_after": means.get("after"), "pct_change": None, "low": None, "high": None}
        if len(means) == 2 and means["before"]:
            changes = (drawn["after"] - drawn["before"]) / np.where(drawn["before"] == 0, np.nan, drawn["before"]) * 100
            low, high = np.nanpercentile(changes, [2.5, 97.5])
            row |= {"pct_change": (means["after"] - means["before"]) / means["before"] * 100, "low": low, "high": high}
        return pd.DataFrame([row]).astype({c: "float64" for c in row if c != "metric"}).astype(object).where(lambda x: x.notna(), None)

    rows = metrics.join(counts, "metric", "left")
    return rows.groupBy("metric").applyInPandas(resample, "metric string, mean_before double, mean_after double, pct_change double, low double, high double")
