"""Quality measurements and check results.

Every check is built from a few measurements - a row count, a count of rows
for which a condition is TRUE (NULL is never a violation), a distinct count.
All measurements of one table are computed in a single aggregation, so a
layer's checks cost one scan.  Only the resulting numbers reach the Spark
driver; the report is a small DataFrame with one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.numeric import round_half_away
from tripflow.sources.raw import glob_regex

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("passed", T.BooleanType(), False),
        T.StructField("severity", T.StringType(), False),
        T.StructField("blocking", T.BooleanType(), False),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType(), True), False),
    ]
)


@dataclass(frozen=True)
class CheckResult:
    """One check's outcome: layer, name, pass flag, severity, whether it blocks, and named metrics."""

    layer: str
    check_name: str
    passed: bool
    severity: str
    blocking: bool
    metrics: dict[str, float | None] = field(default_factory=dict)

    @property
    def blocks(self) -> bool:
        return self.blocking and not self.passed

    def row(self) -> tuple:
        m = {k: (None if v is None else float(v)) for k, v in self.metrics.items()}
        return (self.layer, self.check_name, bool(self.passed), self.severity, bool(self.blocking), m)


def report(spark: SparkSession, results: list[CheckResult]) -> DataFrame:
    """Check results as a report DataFrame, one row per check."""
    return spark.createDataFrame([r.row() for r in results], REPORT_SCHEMA)


def _error(layer: str, name: str, bad: int, blocking: bool = True) -> CheckResult:
    """Zero-tolerance check: passes when no row violates; reports bad_rows."""
    return CheckResult(layer, name, bad == 0, "ERROR", blocking, {"bad_rows": bad})


def _share(num: int, den: int) -> Fraction:
    return Fraction(num, den) if den else Fraction(0)


def _limit(x: float) -> Fraction:
    return Fraction(Decimal(str(x)))


# ---------------------------------------------------------------- measurements
def scalar(spark: SparkSession, query: str, **tables: DataFrame):
    """The first value of a SQL query over named DataFrames (``{name}`` in the query).

    The building block of free-form checks, e.g.
    ``scalar(spark, "SELECT COUNT(*) FROM {t} WHERE fare_amount < 0", t=silver)``.
    """
    row = spark.sql(query, **tables).first()
    return None if row is None else row[0]


def violation_count(df: DataFrame, condition: str | Column) -> tuple[int, int]:
    """(rows, rows where condition is TRUE) in one pass."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    r = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(cond).alias("bad")).first()
    return int(r["rows"]), int(r["bad"])


def rule_conditions() -> dict[str, Column]:
    """Violation conditions of the four Silver rule checks, over Silver column names."""
    c = F.col
    return {
        "silver_no_negative_fares": (c("fare_amount") <= 0) | (c("total_amount") <= 0),
        "silver_valid_durations": (c("trip_duration_min") < 1) | (c("trip_duration_min") > 1440),
        "silver_values_in_range": (c("trip_distance") <= 0)
        | (c("trip_distance") >= 100)
        | ~c("passenger_count").between(1, 6)
        | (c("dropoff_datetime") <= c("pickup_datetime")),
        "silver_no_null_keys": c("pickup_datetime").isNull()
        | c("dropoff_datetime").isNull()
        | c("fare_amount").isNull()
        | c("total_amount").isNull()
        | c("pickup_hour").isNull()
        | c("congestion_era").isNull()
        | c("cbd_congestion_fee").isNull(),
    }


# ---------------------------------------------------------------- bronze
def bronze_checks(bronze: DataFrame, listing: DataFrame, fee_files_pattern: str = "yellow_tripdata_2025-*.parquet") -> list[CheckResult]:
    """bronze_not_empty and bronze_schema_evolved, from one aggregation over Bronze and the raw listing."""
    m = bronze.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_source_file").alias("files")
    ).first()
    rows, files = int(m["rows"]), int(m["files"])
    has_new_files = not listing.filter(F.col("file_name").rlike(glob_regex(fee_files_pattern))).isEmpty()
    has_fee = "cbd_congestion_fee" in bronze.columns
    return [
        CheckResult("bronze", "bronze_not_empty", rows > 0, "ERROR", True, {"rows": rows, "source_files": files}),
        CheckResult(
            "bronze",
            "bronze_schema_evolved",
            has_fee or not has_new_files,
            "WARN",
            False,
            {"has_2025_files": float(has_new_files), "has_cbd_congestion_fee": float(has_fee)},
        ),
    ]


# ---------------------------------------------------------------- silver
def silver_rule_checks(silver_like: DataFrame) -> list[CheckResult]:
    """The four zero-tolerance rule checks, measured in one aggregation."""
    conds = rule_conditions()
    m = silver_like.agg(*[F.count_if(c).alias(n) for n, c in conds.items()]).first()
    return [_error("silver", n, int(m[n])) for n in conds]


def silver_checks(silver: DataFrame, bronze_rows: int, max_removed_share: float = 0.30, max_unmatched_share: float = 0.01) -> list[CheckResult]:
    """All six Silver checks: one aggregation over Silver, plus Bronze's row count."""
    conds = rule_conditions()
    m = silver.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("pickup_borough").isNull()).alias("_unmatched"),
        *[F.count_if(c).alias(n) for n, c in conds.items()],
    ).first()
    results = [_error("silver", n, int(m[n])) for n in conds]
    silver_rows, unmatched = int(m["_rows"]), int(m["_unmatched"])
    removed = _share(bronze_rows - silver_rows, bronze_rows)
    results.append(
        CheckResult(
            "silver",
            "silver_reconciles_with_bronze",
            silver_rows <= bronze_rows and removed <= _limit(max_removed_share),
            "ERROR",
            True,
            {
                "bronze_rows": bronze_rows,
                "silver_rows": silver_rows,
                "removed_share": round_half_away(removed, 4),
                "max_removed_share": max_removed_share,
            },
        )
    )
    share = _share(unmatched, silver_rows)
    results.append(
        CheckResult(
            "silver",
            "silver_zones_resolved",
            share <= _limit(max_unmatched_share),
            "WARN",
            False,
            {"unmatched_pickup_zones": unmatched, "unmatched_share": round_half_away(share, 4)},
        )
    )
    return results


# ---------------------------------------------------------------- gold
def gold_checks(demand_by_hour: DataFrame, congestion_impact: DataFrame, silver_rows: int) -> list[CheckResult]:
    """Hourly demand adds up to Silver's rows; the headline table has both eras.  Neither blocks."""
    gold_trips = demand_by_hour.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("t")).first()["t"]
    eras = congestion_impact.agg(F.count_distinct("congestion_era").alias("e")).first()["e"]
    return [
        CheckResult(
            "gold",
            "gold_demand_reconciles_with_silver",
            int(gold_trips) == silver_rows,
            "ERROR",
            False,
            {"gold_trips": int(gold_trips), "silver_rows": silver_rows},
        ),
        CheckResult("gold", "gold_congestion_impact_has_both_eras", int(eras) == 2, "ERROR", False, {"eras": int(eras)}),
    ]
