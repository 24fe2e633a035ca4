"""Column expressions shared by the jobs; all run JVM-side inside whole-stage codegen."""

from ratecraft.functions.columns import (
    days_between,
    epoch_to_timestamp,
    genre_tokens,
    nearest_month_start,
    nearest_sunday,
    rating_is_valid,
    rating_reject_reason,
    release_year,
    split_hash,
    time_bin,
    user_drift,
)

__all__ = [
    "days_between",
    "epoch_to_timestamp",
    "genre_tokens",
    "nearest_month_start",
    "nearest_sunday",
    "rating_is_valid",
    "rating_reject_reason",
    "release_year",
    "split_hash",
    "time_bin",
    "user_drift",
]
