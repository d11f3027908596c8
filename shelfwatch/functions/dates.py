"""Column expressions for report dates and calendar months."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_bounded_date(text: Column | str, first_year: int, last_year: int) -> Column:
    """Parse the digits in ``text`` as YYYYMMDD; return null if invalid or outside the year range."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    in_range = digits.between(f"{first_year:04d}0101", f"{last_year:04d}1231")
    # Casting an ISO string is three times as fast as parsing with a date format.
    dash = F.lit("-")
    iso_date = F.overlay(F.overlay(digits, dash, 7, 0), dash, 5, 0)
    return F.when((F.octet_length(digits) == 8) & in_range, iso_date.try_cast("date"))


def format_iso_date(date: Column | str) -> Column:
    """Format a date as YYYY-MM-DD, regardless of the session time zone and locale."""
    return (F.col(date) if isinstance(date, str) else date).cast("string")


def initiation_period() -> Column:
    """Return the first day of the month given by ``initiated_year`` and ``initiated_month``."""
    return F.expr("make_date(initiated_year, initiated_month, 1)")


def initiation_month_index() -> Column:
    """Return the initiation month as a sequential index, where consecutive months differ by one."""
    return F.expr("initiated_year * 12 + initiated_month - 1")


def utc_timestamp(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz``, as stored in the tables. Naive input is UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")
