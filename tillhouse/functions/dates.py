"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    extract,
    floor,
    lit,
    pmod,
    substring_index,
    unix_micros,
    unix_seconds,
)

from tillhouse.functions.readings import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def period_number(moment: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, using buckets of `seconds` from the Unix epoch."""
    return floor(unix_seconds(moment) / seconds)


def utc_date(moment: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(period_number(moment, SECONDS_PER_DAY).cast("int"))


def utc_hour(moment: Column | str) -> Column:
    """Return the hour of a timestamp in UTC, from 0 to 23."""
    return pmod(period_number(moment, SECONDS_PER_HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from `start` to `end`, in microseconds."""
    return unix_micros(end) - unix_micros(start)


def format_date(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return as_column(date_col).cast("string")


def format_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(format_date(date_col), "-", 2)


def format_year(date_col: Column | str) -> Column:
    """Format a date as yyyy."""
    return substring_index(format_date(date_col), "-", 1)


def iso_week_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year of a date, e.g. 2020 for 2021-01-01."""
    return extract(lit("YEAROFWEEK"), date_col)


def month_before(date_col: Column | str) -> Column:
    """Return the date one month earlier, clamped to the last day of that month."""
    return add_months(date_col, -1)
