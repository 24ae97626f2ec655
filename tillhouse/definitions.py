"""Independent DuckDB SQL reference implementations of the exact queries.

A query's definition is the `.sql` file of the same name next to its module; tests compare the two.
In these files, `{{ cents(amount) }}` expands to one of the parser templates below, and
`{{ reports/baskets }}` includes that SQL file from the package as a subquery. Table names match
those in an export, and dates match the sample export used by the tests.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

_TRIM_SQL = "trim({0}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_IS_NUMBER_SQL = (
    rf"regexp_full_match({_TRIM_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
)
_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"

_PARSER_SQL_TEMPLATES = {
    "number": f"(CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST({_TRIM_SQL} AS DOUBLE) END)",
    "decimal": f"(CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST({_TRIM_SQL} AS DECIMAL(23, 10)) END)",
    "cents": f"(CASE WHEN {_IS_NUMBER_SQL} THEN TRY_CAST({_TRIM_SQL} AS DECIMAL(14, 2)) * 100 END)::BIGINT",
    "code": rf"TRY_CAST(regexp_extract({_TRIM_SQL}, '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER)",
    "flag": f"(CASE lower({_TRIM_SQL}) WHEN 'true' THEN true WHEN 'false' THEN false END)",
    "written_date": f"TRY_CAST(regexp_extract({_TRIM_SQL}, '^({_DATE_PATTERN})([ T]|$)', 1) AS DATE)",
    "instant": rf"""(
        CASE WHEN regexp_full_match({_TRIM_SQL}, '{_DATE_PATTERN}([ T]{_TIME_PATTERN})?')
             THEN TRY_CAST({_TRIM_SQL} AS TIMESTAMP)
             WHEN regexp_full_match({_TRIM_SQL}, '{_DATE_PATTERN}[ T]{_TIME_PATTERN}(Z|[+-]\d\d:\d\d)')
             THEN make_timestamp(epoch_us(TRY_CAST({_TRIM_SQL} AS TIMESTAMPTZ)))
        END)""",
    "utc": "make_timestamp(epoch_us({0}))",
}

_PLACEHOLDER = re.compile(r"\{\{ ([\w/]+)(?:\((.+?)\))? \}\}")


def get_sql_definition(query: Callable[..., object]) -> str | None:
    """Return a query's reference SQL, or None if it has no exact definition."""
    query = query.func if isinstance(query, partial) else query
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_sql_template(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def expand_sql_template(sql: str) -> str:
    """Expand parser placeholders and recursively inline included SQL files."""

    def expand_placeholder(match: re.Match[str]) -> str:
        name, argument = match.groups()
        if argument:
            return _PARSER_SQL_TEMPLATES[name].format(argument)
        included_sql = (Path(__file__).parent / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        return f"(\n{expand_sql_template(included_sql)})"

    return _PLACEHOLDER.sub(expand_placeholder, sql)
