"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
_DATE_OR_TS_RE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# Look-back lengths in days of the named dashboard periods; unknown names use 30.
PERIOD_DAYS = {"7d": 7, "30d": 30, "90d": 90, "1y": 365}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c: Column | str, allow_time: bool = False) -> Column:
    """A date when the text is exactly yyyy-MM-dd (optionally with HH:mm:ss) and a real day.

    Anything else, including impossible days such as 2023-02-30, is null.
    The time part, when allowed, is dropped.
    """
    text = _col(c)
    pattern = _DATE_OR_TS_RE if allow_time else _DATE_RE
    return F.when(text.rlike(pattern), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_timestamp_strict(c: Column | str) -> Column:
    """A timestamp when the text is exactly yyyy-MM-dd or yyyy-MM-dd HH:mm:ss naming a real moment."""
    text = _col(c)
    return (
        F.when(text.rlike(_DATE_RE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
        .when(text.rlike(_DATE_OR_TS_RE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (dates)."""
    return F.datediff(_col(end), _col(start))


def age_years(birth: Column | str, as_of: dt.date | Column) -> Column:
    """Completed years from ``birth`` to ``as_of``.

    A 29 February date reaches its anniversary on 1 March in other years.
    """
    b = _col(birth)
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    not_reached = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    return (F.year(ref) - F.year(b) - F.when(not_reached, 1).otherwise(0)).cast("int")


def weekday_monday0(c: Column | str) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def calendar_season(c: Column | str) -> Column:
    """Winter Dec-Feb, Spring Mar-May, Summer Jun-Aug, Fall Sep-Nov."""
    m = F.month(_col(c))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isNotNull(), "Fall")
    )


def period_bounds(period: str, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """(start, end) of a named look-back period ending at ``as_of``, both inclusive."""
    days = PERIOD_DAYS.get(period, 30)
    return as_of - dt.timedelta(days=days), as_of
