"""Parse messy order CSV files from external shops, where each file has its own header.

Spark's CSV reader applies one header to all files. This module instead takes a table of lines
(`file_name`, `line_no`, `line_text`) and joins each line to its file's header, so even a single
very large file is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    transform,
    trim,
    try_element_at,
    when,
)

from tillhouse.operators.joins import skew_join
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.sources.lake import BRONZE, InputTables
from tillhouse.sources.quarantine import store_and_quarantine
from tillhouse.sources.scratch import materialize

# Matches a comma and the next field, either quoted (with \" as an escaped quote) or unquoted.
_FIELD_PATTERN = r',("(?:[^"\\]++|\\"?+)*+"(?=,|\z)|[^,]*+)'


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shop order files permissively, returning one row of strings per data line."""
    parsed_df = parse_lines(
        InputTables(spark, data_dir)["order_csv_line"], ORDER_COLUMNS
    )
    return parsed_df.filter(col("header_width").isNotNull()).select(
        "file_name", *ORDER_COLUMNS
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load shop order files with strict validation and return the quarantined lines."""
    inputs = InputTables(spark, data_dir)
    field_count = col("field_count")
    expected_count = col("header_width")
    reason = (
        when(col("positions.order_id").isNull(), "no_header")
        .when(field_count < expected_count, "too_few_fields")
        .when(field_count > expected_count, "too_many_fields")
        .when(col("order_id").isNull(), "no_order_id")
    )
    checked_df = parse_lines(inputs["order_csv_line"], ORDER_COLUMNS).withColumn(
        "reason", reason
    )
    return store_and_quarantine(
        inputs.lake(lake_root),
        BRONZE,
        "shop_order",
        checked_df,
        verdict="reason",
        accepted_columns=ORDER_COLUMNS,
        rejected_columns=("file_name", "line_no", "reason", "line_text"),
    ).rejected


def parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `columns` from each data line, using line 1 of its file as the header.

    Blank lines are skipped. Fields that are empty, or missing from the line or header, are null.
    Also adds the line's `field_count` and its file's `header_width` and column `positions`. The
    last two are null for a file without a header.
    """
    data_df = lines_df.filter((col("line_no") > 1) & (trim("line_text") != ""))
    # Materialize the headers so Spark knows their size. If small, the join won't shuffle the lines.
    headers_df = materialize(_parse_headers(lines_df, columns))
    fields_df = skew_join(data_df, headers_df, "file_name", "left").withColumn(
        "fields", _split_fields(col("line_text"))
    )
    values = {
        c: _unquote(try_element_at("fields", col("positions")[c])) for c in columns
    }
    return fields_df.withColumns({"field_count": size("fields"), **values}).drop(
        "fields"
    )


def _parse_headers(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    header_text = regexp_replace(F.min("line_text"), "^\ufeff", "")
    headers_df = (
        lines_df.filter(col("line_no") == 1)
        .groupBy("file_name")
        .agg(transform(_split_fields(header_text), _unquote).alias("names"))
    )
    positions = [
        nullifzero(array_position("names", c)).cast("int").alias(c) for c in columns
    ]
    return headers_df.select(
        "file_name",
        size("names").alias("header_width"),
        struct(*positions).alias("positions"),
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('\\"'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
