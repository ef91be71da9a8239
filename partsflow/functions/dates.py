"""Date arithmetic and validity predicates.

Timestamps are interpreted as UTC regardless of the session time zone. Validity intervals are inclusive:
a null ``valid_to`` is open-ended, and a row with a null ``valid_from`` or ``is_active`` is never valid.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def year_start(year: int) -> date:
    return date(year, 1, 1)


def year_end(year: int) -> date:
    return date(year, 12, 31)


def utc_date(timestamp_col: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def months_since_epoch(date_col: Column | str) -> Column:
    """Return the months since January 1970. Integer arithmetic avoids the drift of adding months to dates."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_end(month_index: Column | str) -> Column:
    """Return the last day of the month for an index from :func:`months_since_epoch`."""
    return F.last_day(F.add_months(F.lit(date(1970, 1, 1)), month_index))


def in_year(date_col: str, year: int) -> Column:
    """Check whether the date is in ``year``. A date range allows predicate pushdown, unlike ``year(date_col)``."""
    return F.expr(
        f"{date_col} >= DATE'{year_start(year)}' AND {date_col} <= DATE'{year_end(year)}'"
    )


def valid_between(start_date: date, end_date: date) -> Column:
    """Check whether the row is active and its validity interval overlaps ``[start_date, end_date]``."""
    return F.expr(
        f"is_active AND valid_from <= DATE'{end_date:%Y-%m-%d}' "
        f"AND (valid_to IS NULL OR valid_to >= DATE'{start_date:%Y-%m-%d}')"
    )


def valid_on(as_of: date) -> Column:
    return valid_between(as_of, as_of)


def has_valid_interval() -> Column:
    """Check whether the row is active and its validity interval is non-empty."""
    return F.expr(
        "is_active AND valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)"
    )
