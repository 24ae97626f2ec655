"""Row-level validation that keeps invalid orders and order lines out of the silver layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, zeroifnull

from tillhouse.functions.dates import today, utc_date
from tillhouse.functions.readings import cents, code, instant, number
from tillhouse.functions.text import concat_matching_names, upper_trimmed
from tillhouse.operators.joins import union_all, with_membership_flag
from tillhouse.operators.screening import split_by_bloom_filter
from tillhouse.schema import LINE_COLUMNS, ORDER_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import SILVER, InputTables
from tillhouse.sources.quarantine import store_and_quarantine
from tillhouse.sources.scratch import materialize


def order_validation(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse and validate all orders, returning each with a `problems` column (null if valid).

    Valid orders are written to a typed table. Invalid orders are quarantined, with their raw
    values preserved in the `original` column.
    """
    inputs = InputTables(spark, data_dir)
    validated = validate_orders(
        inputs["order"], inputs["order_status_lookup"], run_date or today()
    )
    stored = store_and_quarantine(
        inputs.lake(lake_root),
        SILVER,
        "order",
        validated,
        verdict="problems",
        accepted_columns=validated.drop("original", "problems").columns,
        rejected_columns=validated.columns,
    )
    return stored.rejected.unionByName(
        stored.accepted, allowMissingColumns=True
    ).select(
        "order_id", "status_code", "amount_cents", "currency", "ordered_at", "problems"
    )


def order_item_validation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write valid order lines to silver; quarantine and return invalid ones with `problems`."""
    inputs = InputTables(spark, data_dir)
    validated = validate_lines(
        inputs["order_item"],
        inputs["order"],
        inputs["product"],
        inputs["order_item_status_lookup"],
    )
    return store_and_quarantine(
        inputs.lake(lake_root),
        SILVER,
        "order_item",
        validated,
        verdict="problems",
        accepted_columns=LINE_COLUMNS,
        rejected_columns=validated.columns,
    ).rejected


def validate_orders(
    orders: DataFrame, statuses: DataFrame, run_date: date
) -> DataFrame:
    """Return typed orders with raw values in `original` and failed checks in `problems`."""
    flagged = with_membership_flag(
        orders, _find_duplicate_keys(orders, "order_id"), "order_id", "repeated"
    )
    flagged = with_membership_flag(
        flagged, _select_status_ids(statuses), "status", "known_status"
    )
    typed = flagged.withColumns(
        {
            "original": struct(*ORDER_COLUMNS),
            "status_code": code("status"),
            "amount_cents": cents("order_amount"),
            "currency": upper_trimmed("currency"),
            "ordered_at": instant("order_date"),
        }
    )
    failed_checks = concat_matching_names(
        {
            "no_id": col("order_id").isNull(),
            "repeated_id": col("repeated"),
            "bad_status": ~col("known_status"),
            "bad_amount": col("amount_cents").isNull(),
            "bad_currency": col("currency").isNull()
            | ~col("currency").rlike(r"^[A-Z]{3}\z"),
            "bad_date": col("ordered_at").isNull(),
            "future_date": utc_date("ordered_at") >= run_date,
        }
    )
    return typed.select(
        "order_id",
        "customer_id",
        "address_id",
        "status_code",
        "amount_cents",
        "currency",
        "ordered_at",
        "original",
        failed_checks.alias("problems"),
    )


def validate_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each order line unchanged, with its failed checks in `problems`.

    Duplicate and orphan keys are detected from the key columns alone. A Bloom filter then limits
    the shuffle of full rows to the lines that may contain one.
    """
    key_checks = {
        "repeated": _find_duplicate_keys(lines, "order_item_id")
        .select("order_item_id")
        .dropna(),
        "dangling_order": _find_orphan_keys(lines, orders, "order_id"),
        "dangling_product": _find_orphan_keys(lines, products, "product_id"),
    }
    invalid_key_dfs = run_concurrently(
        lines.sparkSession, materialize, key_checks.values()
    )
    candidates, non_candidates = split_by_bloom_filter(lines, *invalid_key_dfs)
    for flag_name, invalid_keys in zip(key_checks, invalid_key_dfs):
        candidates = with_membership_flag(
            candidates, invalid_keys, invalid_keys.columns[0], flag_name
        )
    flagged = candidates.unionByName(
        non_candidates.withColumns(dict.fromkeys(key_checks, lit(False)))
    )
    flagged = with_membership_flag(
        flagged, _select_status_ids(statuses), "status", "known_status"
    )
    failed_checks = concat_matching_names(
        {
            "no_id": col("order_item_id").isNull(),
            "repeated_id": col("repeated"),
            "unknown_order": col("order_id").isNull() | col("dangling_order"),
            "unknown_product": col("product_id").isNull() | col("dangling_product"),
            "bad_status": ~col("known_status"),
            "bad_quantity": zeroifnull(number("quantity")) <= 0,
        }
    )
    return flagged.select(*LINE_COLUMNS, failed_checks.alias("problems"))


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter(col("count") > 1)


def _find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys of `child_df` that have no match in `parent_df`."""
    all_keys = union_all(
        [child_df.select(key), parent_df.select(key, lit(True).alias("known"))]
    )
    keys = all_keys.dropna(subset=key).groupBy(key).agg(bool_or("known").alias("known"))
    return keys.filter(isnull("known")).select(
        col(key).cast(child_df.schema[key].dataType)
    )


def _select_status_ids(lookup: DataFrame) -> DataFrame:
    return lookup.select(lookup[0].alias("status"))
