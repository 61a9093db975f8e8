"""Quality checks of stored layers and the gated refresh.

Checks always read what was stored, never the plan that produced it, so a
row damaged after a write is still caught.  A refresh writes a layer, checks
it, and stops before the next layer when a blocking check fails; Gold from an
earlier run is then left untouched.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.quality import (
    REPORT_SCHEMA,
    CheckResult,
    bronze_checks,
    gold_checks,
    scalar,
    silver_checks,
)
from tripflow.plans.bronze import ingest_bronze
from tripflow.plans.gold import GOLD_TABLES, build_gold, read_gold
from tripflow.plans.silver import build_silver
from tripflow.settings import DEFAULT, Settings
from tripflow.sources.layers import Lakehouse


def check_bronze(lake: Lakehouse, listing: DataFrame) -> list[CheckResult]:
    """The Bronze checks on stored Bronze and the raw folder's listing."""
    return bronze_checks(lake.read("bronze"), listing)


def check_silver(lake: Lakehouse, settings: Settings = DEFAULT, bronze_rows: int | None = None) -> list[CheckResult]:
    """The Silver checks; `bronze_rows` may pass a count already measured on stored Bronze."""
    if bronze_rows is None:
        bronze_rows = lake.count("bronze")
    return silver_checks(lake.read("silver"), bronze_rows, settings.max_removed_share, settings.max_unmatched_share)


def check_gold(lake: Lakehouse, silver_rows: int | None = None) -> list[CheckResult]:
    """The Gold checks; `silver_rows` may pass a count already measured on stored Silver."""
    if silver_rows is None:
        silver_rows = lake.count("silver")
    return gold_checks(read_gold(lake, "gold_demand_by_hour"), read_gold(lake, "gold_congestion_impact"), silver_rows)


def quality_report(lake: Lakehouse, listing: DataFrame, settings: Settings = DEFAULT) -> list[CheckResult]:
    """All ten checks on the stored layers, Bronze then Silver then Gold.  Blocks nothing.

    The three layers' measurements are independent, so they run together.
    """
    from tripflow.plans.parallel import run_together

    parts = run_together(
        {
            "bronze": lambda: check_bronze(lake, listing),
            "silver": lambda: check_silver(lake, settings),
            "gold": lambda: check_gold(lake),
        }
    )
    return parts["bronze"] + parts["silver"] + parts["gold"]


GATED_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [T.StructField("layer_rows", T.LongType(), False)])


@dataclass
class RefreshOutcome:
    """What a gated refresh did: checks that ran, stored rows per layer, and whether it succeeded."""

    results: list[tuple[CheckResult, int]] = field(default_factory=list)
    layer_rows: dict[str, int] = field(default_factory=dict)
    gold_rows: dict[str, int] = field(default_factory=dict)
    stopped_after: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.stopped_after is None

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [r.row() + (n,) for r, n in self.results]
        return spark.createDataFrame(rows, GATED_SCHEMA)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """Stored rows of each layer table that the run wrote, then their total."""
        counts = {name: n for name, n in self.layer_rows.items() if name != "gold"} | self.gold_rows
        return spark.createDataFrame([*counts.items(), ("total", sum(counts.values()))], "table_name string, rows long")


def gated_refresh(
    lake: Lakehouse,
    raw_frames: list[DataFrame],
    zones: DataFrame,
    listing: DataFrame,
    settings: Settings = DEFAULT,
    file_column: str = "source_file",
    ingested_at: str | None = None,
) -> RefreshOutcome:
    """Bronze -> check -> Silver -> check -> Gold -> check, stopping on a blocking failure."""
    out = RefreshOutcome()

    def record(layer: str, results: list[CheckResult], rows: int) -> bool:
        out.layer_rows[layer] = rows
        out.results.extend((r, rows) for r in results)
        if any(r.blocks for r in results):
            out.stopped_after = layer
            return False
        return True

    ingest_bronze(lake, raw_frames, file_column, ingested_at)
    b = check_bronze(lake, listing)
    bronze_rows = int(b[0].metrics["rows"])  # measured on the stored table
    if not record("bronze", b, bronze_rows):
        return out
    build_silver(lake, zones, settings)
    s = check_silver(lake, settings, bronze_rows=bronze_rows)
    silver_rows = int(s[4].metrics["silver_rows"])  # measured on the stored table
    if not record("silver", s, silver_rows):
        return out
    # rows counted while each Gold table was written
    out.gold_rows = build_gold(lake, settings)
    record("gold", check_gold(lake, silver_rows=silver_rows), sum(out.gold_rows.values()))
    return out


#: Stored tables by name, with their place in a lakehouse.
STORED = {"bronze": "bronze", "silver": "silver", **{name: f"gold/{name}" for name in GOLD_TABLES}}


def refresh_report(
    lake: Lakehouse, raw_frames: list[DataFrame], zones: DataFrame, listing: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Refresh a lakehouse in place, gated by the checks, and report each stored table.

    One row per table: rows before and after (0 where there is none), whether
    this run replaced it, and whether the run succeeded as a whole.
    """

    def rows() -> dict[str, int]:
        return {name: lake.count(table) if lake.exists(table) else 0 for name, table in STORED.items()}

    before = rows()
    outcome = gated_refresh(lake, raw_frames, zones, listing, settings)
    after, written = rows(), outcome.layer_rows | outcome.gold_rows
    return lake.spark.createDataFrame(
        [(name, before[name], after[name], name in written, outcome.succeeded) for name in STORED],
        "table_name string, rows_before long, rows_after long, replaced boolean, run_succeeded boolean",
    )


#: Name, query text and expected value of the checks that run when none are given.
SCALAR_CHECKS = (
    ("source_files", "SELECT COUNT(DISTINCT _source_file) FROM bronze", None),
    ("demand_gap", "SELECT (SELECT SUM(trips) FROM gold_demand_by_hour) - (SELECT COUNT(*) FROM silver)", 0),
    ("eras", "SELECT COUNT(DISTINCT congestion_era) FROM gold_congestion_impact", 2),
)


def scalar_checks(lake: Lakehouse, checks: Iterable[tuple[str, str, float | None]] = SCALAR_CHECKS) -> DataFrame:
    """The first value of each query over the stored tables, compared with the one expected.

    passed is NULL where nothing is expected, and false for a missing value.
    The tables become temporary views of the session; nothing is written.
    """
    lake.views(**{name: table for name, table in STORED.items() if lake.exists(table)})
    found = []
    for name, query, expected in checks:
        value = scalar(lake.spark, query)
        value = None if value is None else float(value)
        expected = None if expected is None else float(expected)
        found.append((name, value, expected, None if expected is None else value == expected))
    return lake.spark.createDataFrame(found, "check_name string, value double, expected double, passed boolean")


VERIFY_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType(), False),
        T.StructField("expected_rows", T.LongType(), True),
        T.StructField("actual_rows", T.LongType(), False),
        T.StructField("matches", T.BooleanType(), False),
    ]
)


def layer_count_verification(lake: Lakehouse, expected: dict[str, int] | None = None) -> DataFrame:
    """Stored Bronze and Silver row counts against expected counts (NULL when not given)."""
    expected = expected or {}
    rows = []
    for layer in ("bronze", "silver"):
        actual = lake.count(layer)
        exp = expected.get(layer)
        rows.append((layer, exp, actual, exp is not None and int(exp) == actual))
    return lake.spark.createDataFrame(rows, VERIFY_SCHEMA)


def violation_report(df: DataFrame, condition: str) -> DataFrame:
    """rows, violations (condition TRUE) and passed, in one aggregation that stays in Spark."""
    cond = F.expr(condition)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(cond).alias("violations")).select(
        "rows", "violations", (F.col("violations") == 0).alias("passed")
    )


def _bronze_sql(select: str) -> str:
    from tripflow.plans.bronze import with_bronze

    return with_bronze(select)


# Check SQL for the default violation count and the layer counts without expectations.
VIOLATION_COUNT_SQL = _bronze_sql("""
SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE fare_amount <= 0 OR total_amount <= 0) AS violations,
       COUNT(*) FILTER (WHERE fare_amount <= 0 OR total_amount <= 0) = 0 AS passed
FROM bronze""")


LAYER_COUNTS_SQL = """
SELECT 'bronze' AS layer, CAST(NULL AS BIGINT) AS expected_rows, (SELECT COUNT(*) FROM bronze) AS actual_rows, false AS matches
UNION ALL
SELECT 'silver', CAST(NULL AS BIGINT), (SELECT COUNT(*) FROM silver), false"""
