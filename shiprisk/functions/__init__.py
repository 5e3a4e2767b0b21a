"""Column expressions shared by reports, dashboard queries and features."""

from shiprisk.functions.expressions import (
    DISRUPTED_STATUS,
    calendar_day_diff,
    clean_double,
    disrupted_flag,
    elapsed_days,
    epoch_micros,
    ratio,
    round_half_up,
    rounded_ratio,
    weekday_monday0,
)

__all__ = [
    "DISRUPTED_STATUS",
    "calendar_day_diff",
    "clean_double",
    "disrupted_flag",
    "elapsed_days",
    "epoch_micros",
    "ratio",
    "round_half_up",
    "rounded_ratio",
    "weekday_monday0",
]
