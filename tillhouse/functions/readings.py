"""Parsers that convert raw string columns to typed values.

All raw columns are strings, and some values are malformed. Each parser ignores surrounding ASCII
whitespace and returns null for invalid input, regardless of the session time zone or ANSI mode.
Regex validation rejects values that Spark's casts would accept, such as `NaN` or a time without a
date. It costs several times as much as a cast, so common code and timestamp formats skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timezone,
    lit,
    octet_length,
    regexp_extract,
    substring,
    substring_index,
    when,
)

# Accepted input formats, as Java regular expressions.
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_CODE_PATTERN = r"^\s*[+-]?\d++(?:\.\d*+)?\s*\z"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def number(text: Column | str) -> Column:
    """Parse a double from decimal digits with an optional sign, decimal point and exponent."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def cents(text: Column | str) -> Column:
    """Parse an amount as exact integer cents, rounding half away from zero; null over 14 digits."""
    return (_parse_decimal(text, 14, 2) * 100).cast("bigint")


def line_cents(quantity: Column | str, unit_price: Column | str) -> Column:
    """Compute an order line total as quantity times price in cents, rounded to the nearest cent."""
    price_cents = cents(unit_price).cast("decimal(14,0)")
    return F.round(_parse_decimal(quantity, 23, 10) * price_cents).try_cast("bigint")


def code(text: Column | str) -> Column:
    """Parse a status code. Fractions are truncated, so `02`, `2.0` and `2.7` all parse as 2."""
    text = as_column(text)
    integer_part = when(octet_length(text) == 1, text).when(
        text.rlike(_CODE_PATTERN), substring_index(text, ".", 1)
    )
    return integer_part.try_cast("int")


def flag(text: Column | str) -> Column:
    """Parse `true` or `false` as a boolean, case-insensitively."""
    return regexp_extract(text, r"(?i)^\s*(true|false)\s*\z", 1).try_cast("boolean")


def instant(text: Column | str) -> Column:
    """Parse an ISO date or datetime as a timestamp, assuming UTC if it has no offset."""
    text = as_column(text)
    midnight_utc = concat(regexp_extract(text, _DATE_PATTERN, 0), lit("T00:00:00Z"))
    is_naive_datetime = (octet_length(text) == 19) & (substring(text, 17, 1) == ":")
    normalised_text = (
        when(is_naive_datetime & current_timezone().isin("UTC", "Etc/UTC"), text)
        .when(text.rlike(rf"^\s*{_DATETIME_PATTERN}\s*\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^\s*{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\s*\z"), text)
        .when(text.rlike(rf"^\s*{_DATE_PATTERN}\s*\z"), midnight_utc)
    )
    return normalised_text.try_cast("timestamp")


def written_date(text: Column | str) -> Column:
    """Parse the leading ISO date, ignoring any time and offset after it."""
    return regexp_extract(text, rf"^\s*({_DATE_PATTERN})(?:[ T]|\s*\z)", 1).try_cast(
        "date"
    )


def _parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    # Check the magnitude first: rescaling a decimal such as 1e-999999999 takes minutes.
    magnitude = F.abs(number(text))
    safe_text = when(magnitude > 10.0 ** -(scale + 1), as_column(text)).when(
        magnitude >= 0, "0"
    )
    return safe_text.try_cast(f"decimal({precision},{scale})")
