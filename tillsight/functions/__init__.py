"""Column expressions shared by the operators."""

from tillsight.functions.dates import (
    age_years,
    calendar_season,
    days_between,
    parse_date_strict,
    parse_timestamp_strict,
    period_bounds,
    weekday_monday0,
)
from tillsight.functions.numbers import (
    amount_band,
    format_currency,
    pct_change,
    round_half_even,
    safe_divide,
    safe_mean,
)
from tillsight.functions.text import strip_unicode, title_case, valid_email

__all__ = [
    "age_years",
    "amount_band",
    "calendar_season",
    "days_between",
    "format_currency",
    "parse_date_strict",
    "parse_timestamp_strict",
    "pct_change",
    "period_bounds",
    "round_half_even",
    "safe_divide",
    "safe_mean",
    "strip_unicode",
    "title_case",
    "valid_email",
    "weekday_monday0",
]
