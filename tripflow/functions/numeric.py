"""Exact sums and means of decimal amounts, rounded half away from zero.

Amounts arrive as doubles holding values with a fixed number of decimals
(two for dollars and miles, none for minutes).  Summing doubles depends on
the order rows are added in, which differs with partitioning, so a rounded
mean could change from run to run.  Here every value is first scaled to an
integer count of units (cents, for scale 2), summed as a long - exact and
order-independent - and the final quotient is computed in decimal arithmetic
and rounded half away from zero, which is what the published tables show.
All expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers of any realistic count or sum of units.
_NUM = "decimal(22,0)"
_DEN = "decimal(20,0)"


def scaled_units(x: Column, scale: int = 2) -> Column:
    """x as a long number of 10**-scale units, rounded half away from zero; NULL for NULL, NaN or infinity.

    The cut-off rest of a double is exact, so comparing it with a half gives what
    ``round`` does, without a decimal number and its text for every value.
    """
    units = x * F.lit(10**scale) if scale else x
    whole = units.try_cast("long")
    rest = units - whole
    return whole + F.when(rest >= 0.5, 1).when(rest <= -0.5, -1).otherwise(0)


def round_ratio(num: Column, den: Column, digits: int, shift: int = 0) -> Column:
    """num * 10**shift / den rounded half away from zero to `digits` decimals.

    num and den are integral columns (longs or integral decimals); the result is
    a double, or NULL when den is 0 or NULL.  With shift = -scale the numerator
    may be a sum of scaled units.
    """
    exp = digits + shift
    n = num.cast(_NUM)
    d = den.cast(_DEN)
    if exp >= 0:
        n = n * F.lit(10**exp).cast(_NUM)
    else:
        d = d * F.lit(10 ** (-exp)).cast(_DEN)
    rest = n % d  # the quotient of what is left is whole, so nothing is lost to the decimal scale
    away = F.when(F.abs(rest) * 2 >= F.abs(d), F.signum(n) * F.signum(d)).otherwise(0.0)
    q = F.when(d != 0, ((n - rest) / d).cast("double") + away)
    return q / F.lit(float(10**digits))


def exact_mean(x: Column, digits: int, scale: int = 2) -> Column:
    """Aggregate: mean of non-NULL x, exact on `scale`-decimal inputs, rounded to `digits`."""
    units = scaled_units(x, scale)
    return round_ratio(F.sum(units), F.count(units), digits, shift=-scale)


def exact_sum(x: Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of non-NULL x on `scale`-decimal inputs, as a double."""
    return F.sum(scaled_units(x, scale)).cast("double") / F.lit(float(10**scale))


def unrounded_mean(x: Column, scale: int = 2) -> Column:
    """Aggregate: exact sum over count of non-NULL x, as a double (not rounded)."""
    units = scaled_units(x, scale)
    total = F.sum(units).cast(_NUM)
    count = F.count(units).cast(_DEN) * F.lit(10**scale).cast(_DEN)
    return F.when(F.count(units) > 0, total / count).cast("double")


def round_half_away(value: Fraction | int | float | None, digits: int) -> float | None:
    """Round an exact Python number half away from zero (for driver-side metrics)."""
    if value is None:
        return None
    v = Fraction(value) if not isinstance(value, float) else Fraction(str(value))
    scaled = v * 10**digits
    sign = -1 if scaled < 0 else 1
    units = (abs(scaled) * 2 + 1) // 2
    return sign * int(units) / 10**digits
