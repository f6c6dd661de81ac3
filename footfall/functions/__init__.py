"""Scalar column functions: parsing, calendars, rounding and flags."""

from footfall.functions.columns import (
    MONEY_TYPE,
    MONTH_NAMES,
    WEEKDAY_NAMES,
    amount_is_unreadable,
    calendar_columns,
    clean_amount,
    cutoff_predicate,
    days_since,
    default_key,
    format_day_first,
    key_is_unreadable,
    money,
    nullify_non_finite,
    parse_day_first,
    parse_id_list,
    round_half_even,
    rounded_ratio,
    threshold_flag,
)

__all__ = [
    "MONEY_TYPE",
    "MONTH_NAMES",
    "WEEKDAY_NAMES",
    "amount_is_unreadable",
    "calendar_columns",
    "clean_amount",
    "cutoff_predicate",
    "days_since",
    "default_key",
    "format_day_first",
    "key_is_unreadable",
    "money",
    "nullify_non_finite",
    "parse_day_first",
    "parse_id_list",
    "round_half_even",
    "rounded_ratio",
    "threshold_flag",
]
