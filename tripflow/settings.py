"""Job parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the layer jobs, checks and reports.

    raw_pattern        glob of the monthly raw files a load takes (top level only)
    fee_start          first pickup instant of the 'after' era (wall-clock, no zone)
    focus_borough      pickup borough compared before and after, matched exactly
    top_routes         number of routes kept by the top-routes table
    max_removed_share  largest share of Bronze that Silver may drop
    max_unmatched_share  largest share of Silver pickups without a zone
    table_format       storage format of the layer tables
    """

    raw_pattern: str = "yellow_tripdata_*.parquet"
    fee_start: str = "2025-01-01 00:00:00"
    focus_borough: str = "Manhattan"
    top_routes: int = 20
    max_removed_share: float = 0.30
    max_unmatched_share: float = 0.01
    table_format: str = "parquet"


DEFAULT = Settings()
