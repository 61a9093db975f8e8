"""SQL text builders for check queries written in portable SQL (DuckDB dialect).

The check queries state each table's meaning independently of the
DataFrame code; tests run them over the same source tables and compare.
Means use the same exact integer arithmetic as ``tripflow.functions.numeric``:
values are scaled to integer units, summed, and the quotient is rounded half
away from zero in integer arithmetic.
"""

from __future__ import annotations


def units(col: str, scale: int = 2) -> str:
    """SQL for the value as a BIGINT count of 10**-scale units; NULL when not a number."""
    if scale == 0:
        return f"TRY_CAST({col} AS BIGINT)"
    return f"TRY_CAST(ROUND({col} * {10**scale}) AS BIGINT)"


def round_div(num: str, den: str) -> str:
    """Integer quotient rounded half away from zero; den must be positive."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return f"(CASE WHEN {n} >= 0 THEN (2 * {n} + {d}) // (2 * {d}) ELSE -((2 * (-{n}) + {d}) // (2 * {d})) END)"


def ratio(num: str, den: str, digits: int, shift: int = 0) -> str:
    """num * 10**shift / den rounded half away from zero to `digits`, as DOUBLE; NULL when den is 0."""
    exp = digits + shift
    n = f"CAST({num} AS HUGEINT) * {10**exp}" if exp >= 0 else f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)" if exp >= 0 else f"CAST({den} AS HUGEINT) * {10 ** (-exp)}"
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({round_div(n, d)} AS DOUBLE) / {float(10**digits)} END)"


def mean(col: str, digits: int, scale: int = 2) -> str:
    """SQL aggregate: exact mean of non-NULL values, rounded half away from zero to `digits`."""
    u = units(col, scale)
    return ratio(f"SUM({u})", f"COUNT({u})", digits, shift=-scale)


def total(col: str, scale: int = 2) -> str:
    """SQL aggregate: exact sum of non-NULL values as DOUBLE."""
    return f"(CAST(SUM({units(col, scale)}) AS DOUBLE) / {float(10**scale)})"
