"""Business definitions shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillhouse.functions.dates import utc_date
from tillhouse.functions.readings import cents, code, instant, number
from tillhouse.functions.text import upper_trimmed
from tillhouse.operators.joins import skew_join, semi_join
from tillhouse.schema import CANCELED_LABEL, ORDER_CANCELED


def is_live() -> Column:
    """Return a predicate for raw orders whose status parses to any non-canceled code, known or not."""
    return code("status") != ORDER_CANCELED


def is_sold() -> Column:
    """Return a predicate for enriched lines whose order has a non-null, non-canceled status label.

    This is stricter than `is_live`, since unknown or non-canonical codes have no label. The line's
    own status is ignored.
    """
    return col("order_status") != CANCELED_LABEL


def order_day() -> Column:
    """Return the UTC date of a raw order."""
    return utc_date(instant("order_date"))


def parse_orders(orders_df: DataFrame) -> DataFrame:
    """Parse raw orders into typed columns, keeping every row. Spark prunes unused columns."""
    return orders_df.select(
        "order_id",
        "customer_id",
        "address_id",
        code("status").alias("status_code"),
        number("order_amount").alias("amount"),
        cents("order_amount").alias("amount_cents"),
        upper_trimmed("currency").alias("currency"),
        instant("order_date").alias("ordered_at"),
    ).withColumn("order_day", utc_date("ordered_at"))


def live_orders(orders_df: DataFrame) -> DataFrame:
    """Return the live (non-canceled) orders with typed columns."""
    return parse_orders(orders_df.filter(is_live()))


def get_dated_live_orders(orders_df: DataFrame) -> DataFrame:
    """Return the live orders that have a parseable date."""
    return live_orders(orders_df).filter(col("ordered_at").isNotNull())


def daily_order_counts(orders_df: DataFrame) -> DataFrame:
    """Count live orders per `order_day`, omitting days with no orders."""
    return (
        get_dated_live_orders(orders_df)
        .groupBy("order_day")
        .agg(count("*").alias("order_count"))
    )


def filter_live_lines(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Semi-join lines to live orders, so duplicate orders do not produce duplicate lines."""
    return semi_join(lines_df, orders_df.filter(is_live()), "order_id")


def get_purchases(
    lines_df: DataFrame, orders_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return each line's `product_id` with its order's `customer_id` and `extra_cols`.

    Rows with nulls are dropped. Orders are deduplicated first to avoid join fan-out.
    """
    buyers_df = (
        orders_df.select("order_id", "customer_id", *extra_cols).dropna().distinct()
    )
    products_df = lines_df.select("order_id", "product_id").dropna()
    return skew_join(products_df, buyers_df, "order_id").drop("order_id")
