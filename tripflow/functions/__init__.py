"""Column expressions: calendar features, fee era and exact rounded means."""

from tripflow.functions.numeric import (
    exact_mean,
    exact_sum,
    round_half_away,
    round_ratio,
    scaled_units,
)
from tripflow.functions.time import (
    day_name,
    fee_era,
    minute_boundaries,
    month_start,
    ntz,
    pickup_hour,
)

__all__ = [
    "day_name",
    "exact_mean",
    "exact_sum",
    "fee_era",
    "minute_boundaries",
    "month_start",
    "ntz",
    "pickup_hour",
    "round_half_away",
    "round_ratio",
    "scaled_units",
]
