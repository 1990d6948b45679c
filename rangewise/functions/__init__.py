"""Reusable Column expressions and grouped statistics."""

from rangewise.functions.columns import (
    clean_double,
    iso_week_label,
    nan_to_null,
    nth_weekday_on_or_after,
    pct_change,
    pct_of,
    pearson,
    round_half_away,
    seconds_of_day,
    weekday,
)

__all__ = [
    "clean_double",
    "iso_week_label",
    "nan_to_null",
    "nth_weekday_on_or_after",
    "pct_change",
    "pct_of",
    "pearson",
    "round_half_away",
    "seconds_of_day",
    "weekday",
]
