"""Column expressions shared by the operators."""

from cadence.functions.columns import (
    MAIN_FEED,
    POSTAL_FEED,
    Feed,
    as_date,
    as_timestamp,
    damped,
    ratio,
    region_key,
    split_playlist_source,
    week_label,
)

__all__ = [
    "MAIN_FEED",
    "POSTAL_FEED",
    "Feed",
    "as_date",
    "as_timestamp",
    "damped",
    "ratio",
    "region_key",
    "split_playlist_source",
    "week_label",
]
