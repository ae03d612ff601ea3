"""Column expressions shared by the operators, re-exported for convenience."""

from beatwise.functions.columns import (
    blank_to_null,
    digits_key,
    month_key,
    months_apart,
    norm_label,
    ratio,
    repeated_keys,
    utc_days,
    utc_month_key,
    year_of,
    month_of,
)

__all__ = [
    "blank_to_null", "digits_key", "month_key", "months_apart", "norm_label", "ratio",
    "repeated_keys", "utc_days", "utc_month_key", "year_of", "month_of",
]
