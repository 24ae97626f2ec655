"""Checks for duplicates and outliers that pass row-level validation but distort aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.readings import cents, number
from tillhouse.operators.joins import skew_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.orders import is_sold, parse_orders
from tillhouse.plans.silver import with_status_label
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per affected product, how many units in the gold reports come from duplicates.

    The silver joins fan out a line for every duplicate of the line, its order and its product.
    `single_units` counts each distinct line once; the three `from_repeated_*` columns sum to the
    remaining reported units.
    """
    inputs = InputTables(spark, data_dir)
    raw_lines = inputs["order_item"]
    lines = raw_lines.groupBy(*raw_lines.columns).agg(count("*").alias("line_rows"))
    orders = (
        with_status_label(
            inputs["order"], inputs["order_status_lookup"], "order_status"
        )
        .filter(is_sold())
        .groupBy("order_id")
        .agg(count("*").alias("order_rows"))
    )
    products = (
        inputs["product"].groupBy("product_id").agg(count("*").alias("product_rows"))
    )
    units = number("quantity")
    line_rows = col("line_rows")
    order_rows = col("order_rows")
    product_rows = coalesce("product_rows", lit(1))
    deduped_units = col("single_units")
    with_line_dups = col("by_lines")
    with_order_dups = col("by_orders")
    return (
        skew_join(lines, orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(units).alias("single_units"),
            F.sum(units * line_rows).alias("by_lines"),
            F.sum(units * line_rows * order_rows).alias("by_orders"),
            F.max(line_rows * order_rows).alias("most_copies"),
        )
        .join(products, "product_id", "left")
        .filter(col("most_copies") * product_rows > 1)
        .select(
            "product_id",
            (with_order_dups * product_rows).alias("reported_units"),
            deduped_units,
            (with_line_dups - deduped_units).alias("from_repeated_lines"),
            (with_order_dups - with_line_dups).alias("from_repeated_orders"),
            (with_order_dups * (product_rows - 1)).alias("from_repeated_products"),
        )
    )


def line_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 1.25, min_lines: int = 5
) -> DataFrame:
    """Find lines priced above `median * factor` or below `median / factor`.

    The exact median is computed per product and order currency, for groups with at least
    `min_lines` lines. Outliers indicate deep discounts, data entry errors or a wrong currency.
    """
    inputs = InputTables(spark, data_dir)
    currencies = (
        parse_orders(inputs["order"])
        .groupBy("order_id")
        .agg(F.min("currency").alias("currency"))
    )
    lines = inputs["order_item"].select(
        "order_item_id",
        "order_id",
        "product_id",
        cents("unit_price").alias("price_cents"),
    )
    group_cols = ["product_id", "currency"]
    line_prices = materialize(
        skew_join(lines, currencies, "order_id").dropna(subset=group_cols)
    )
    medians = exact_quantiles(
        line_prices, group_cols, "price_cents", {"usual_cents": 0.5}
    )
    baselines = medians.filter(col("count") >= min_lines).select(
        *group_cols, "usual_cents"
    )
    price = col("price_cents")
    median_price = col("usual_cents")
    return skew_join(line_prices, baselines, group_cols).filter(
        (price > factor * median_price) | (factor * price < median_price)
    )
