"""Numeric expressions: safe arithmetic, rounding, bands and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a: Column | str, b: Column | str, default: float = 0.0) -> Column:
    """a / b as a double, or ``default`` when b is 0 or null or the result is NaN or infinite."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    bad = q.isNull() | F.isnan(q) | (F.abs(q) == F.lit(float("inf")))
    return F.when(bad, F.lit(default)).otherwise(q)


def safe_mean(c: Column | str, default: float = 0.0) -> Column:
    """Mean of a group's values as a double without nulls and NaN, or ``default`` when none is left."""
    x = _col(c).cast("double")
    return F.coalesce(F.avg(F.when(~F.isnan(x), x)), F.lit(default))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """100 * (current - previous) / previous when previous > 0, else 0."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.when(prev > 0, F.lit(100.0) * (cur - prev) / prev).otherwise(F.lit(0.0))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round a double half to even on its binary value, as rint(x * 10^scale) / 10^scale."""
    factor = 10**scale
    return F.rint(_col(c).cast("double") * factor) / factor


def amount_band(c: Column | str) -> Column:
    """Small < 10, Medium < 50, Large < 200, else Very Large."""
    x = _col(c)
    return (
        F.when(x < 10, "Small")
        .when(x < 50, "Medium")
        .when(x < 200, "Large")
        .when(x.isNotNull(), "Very Large")
    )


def format_currency(c: Column | str) -> Column:
    """"$" + value with comma thousands separators and two decimals; negatives print "$-1,234.50"."""
    return F.concat(F.lit("$"), F.format_number(_col(c).cast("double"), 2))
