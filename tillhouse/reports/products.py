"""Product reports: weekly sales, top sellers, net units, ABC classes and dormant products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, desc, lit, when, zeroifnull

from tillhouse.functions.dates import iso_week_year, today
from tillhouse.functions.readings import code, number
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import sum_before, with_window_columns, top_n_per_group
from tillhouse.orders import is_sold, filter_live_lines, live_orders
from tillhouse.plans.gold import (
    TOP_PRODUCT_COUNT,
    load_report_lines,
    aggregate_units_and_orders,
    sum_units_by_product,
)
from tillhouse.schema import LINE_CANCELED, ORDER_CANCELED
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def product_weekly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and distinct order counts per product, ISO week-year and ISO week."""
    week_keys = {
        "week_year": iso_week_year("written_date"),
        "order_week": col("order_week"),
    }
    return aggregate_units_and_orders(InputTables(spark, data_dir), week_keys)


def monthly_top_products(
    spark: SparkSession, data_dir: str, count: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Rank the best sellers of each calendar month, including their previous month's rank."""
    month_keys = ["order_year", "order_month"]
    sold_lines = load_report_lines(InputTables(spark, data_dir)).filter(is_sold())
    totals = sum_units_by_product(sold_lines, *month_keys).dropna(
        subset=[*month_keys, "total_quantity"]
    )
    sort_order = [desc("total_quantity"), "product_id", "product_name"]
    month_index = col("order_year") * 12 + col("order_month")
    product_window = Window.partitionBy("product_id", "product_name").orderBy(
        month_index
    )
    return top_n_per_group(totals, month_keys, sort_order, count).select(
        *month_keys,
        "place",
        "product_id",
        "product_name",
        "total_quantity",
        F.max("place")
        .over(product_window.rangeBetween(-1, -1))
        .alias("previous_place"),
    )


def product_net_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's ordered units into orphaned, canceled and net sold units.

    The gold reports count a canceled line of a live order as sold; this report does not.
    """
    inputs = InputTables(spark, data_dir)
    is_canceled = bool_or(code("status").eqNullSafe(ORDER_CANCELED)).alias(
        "order_canceled"
    )
    orders = inputs["order"].groupBy("order_id").agg(is_canceled)
    lines = inputs["order_item"].select(
        "order_id",
        "product_id",
        zeroifnull(number("quantity")).alias("units"),
        code("status").eqNullSafe(LINE_CANCELED).alias("line_canceled"),
    )
    order_canceled = col("order_canceled")
    line_canceled = col("line_canceled")
    conditions = {
        "ordered_units": lit(True),
        "orphan_units": order_canceled.isNull(),
        "order_canceled_units": order_canceled,
        "line_canceled_units": ~order_canceled & line_canceled,
        "net_units": ~order_canceled & ~line_canceled,
    }
    sum_exprs = [
        F.sum(when(cond, col("units")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    return (
        skew_join(lines, orders, "order_id", "left")
        .groupBy("product_id")
        .agg(*sum_exprs)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by units sold and assign ABC classes: A is the first 80%, B the next 15%."""
    inputs = InputTables(spark, data_dir)
    products = materialize(
        filter_live_lines(
            inputs["order_item"].dropna(subset="product_id"), inputs["order"]
        )
        .groupBy("product_id")
        .agg(F.sum(number("quantity")).alias("units"))
        .filter(col("units") > 0)
    )
    ranked = with_window_columns(
        products,
        keys=[],
        order=[desc("units"), "product_id"],
        products_before=sum_before(lit(1)),
        units_before=sum_before("units"),
    )
    total_units = products.select(F.sum("units")).scalar()
    units_before = zeroifnull("units_before")
    abc_class = (
        when(100 * units_before < CLASS_A_PERCENT * total_units, "A")
        .when(100 * units_before < CLASS_B_PERCENT * total_units, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "units",
        (zeroifnull("products_before") + 1).alias("place"),
        ((units_before + col("units")) / total_units).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def dormant_products(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    idle_limit: int = 90,
) -> DataFrame:
    """Return catalog products that have never sold or last sold over `idle_limit` days ago."""
    inputs = InputTables(spark, data_dir)
    run_date = run_date or today()
    orders = (
        live_orders(inputs["order"])
        .filter(col("order_day") < run_date)
        .groupBy("order_id")
        .agg(F.max("order_day").alias("order_day"))
    )
    last_sales = (
        skew_join(inputs["order_item"], orders, "order_id")
        .groupBy("product_id")
        .agg(F.max("order_day").alias("last_sold_day"))
    )
    return (
        inputs["product"]
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
        .join(last_sales, "product_id", "left")
        .withColumn("idle_days", datediff(lit(run_date), "last_sold_day"))
        .filter(col("idle_days").isNull() | (col("idle_days") > idle_limit))
    )
