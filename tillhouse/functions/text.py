"""Column helpers for identifiers and string values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    lower,
    nullif,
    trim,
    upper,
    when,
)


def quoted(name: str) -> str:
    """Quote an identifier for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def upper_trimmed(text: Column | str) -> Column:
    """Trim and uppercase a value such as a currency or country code."""
    return upper(trim(text))


def lower_trimmed(text: Column | str) -> Column:
    """Trim and lowercase a value such as a card brand or email address."""
    return lower(trim(text))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or null if none are."""
    matching_names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(matching_names, lit(""))


def has_multiple_values(column: Column) -> Column:
    """Build an aggregate that is true if a group has multiple distinct values, including null."""
    non_null_count = count(column)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(column) != F.max(column))
    )
