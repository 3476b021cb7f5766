"""Column expressions used by the trip jobs; all are built-in Spark expressions."""

from faregrid.functions.numeric import exact_decimal, exact_mean, floor_div, long_floor_div, round_half_up
from faregrid.functions.time import (
    HOUR_BANDS,
    as_utc_instant,
    duration_minutes,
    duration_whole_seconds,
    epoch_micros,
    hour_of_day,
    month_start,
    time_of_day,
    whole_epoch_seconds,
)
from faregrid.functions.zones import NO_ZONE, ZONE_BOXES, zone_assignment

__all__ = [
    "HOUR_BANDS",
    "NO_ZONE",
    "ZONE_BOXES",
    "as_utc_instant",
    "duration_minutes",
    "duration_whole_seconds",
    "epoch_micros",
    "exact_decimal",
    "exact_mean",
    "floor_div",
    "long_floor_div",
    "hour_of_day",
    "month_start",
    "round_half_up",
    "time_of_day",
    "whole_epoch_seconds",
    "zone_assignment",
]
