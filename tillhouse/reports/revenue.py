"""Revenue reports. Unlike the gold totals, these group by currency and use exact cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import format_date, format_month, format_year
from tillhouse.functions.readings import line_cents
from tillhouse.functions.text import upper_trimmed
from tillhouse.operators.joins import skew_join
from tillhouse.orders import get_dated_live_orders, live_orders
from tillhouse.sources.lake import InputTables

# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
YOY_OFFSET_DAYS = 364


def revenue_rollup_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue per currency by day, month, year and all time."""
    orders = get_dated_live_orders(InputTables(spark, data_dir)["order"]).withColumns(
        {"year": trunc("order_day", "year"), "month": trunc("order_day", "month")}
    )
    periods = ("year", "month", "order_day")
    grouping_sets = [["currency"], *[["currency", period] for period in periods]]
    totals = orders.groupingSets(grouping_sets, "currency", *periods).agg(
        *_order_aggregates()
    )
    period_labels = {
        "day": format_date("order_day"),
        "month": format_month("month"),
        "year": format_year("year"),
    }
    level_exprs = [
        when(label.isNotNull(), level) for level, label in period_labels.items()
    ]
    return totals.select(
        "currency",
        coalesce(*level_exprs, lit("all")).alias("level"),
        coalesce(*period_labels.values(), lit("all")).alias("period_name"),
        "order_count",
        "buyer_count",
        "revenue_cents",
    )


def daily_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per currency with rolling, year-to-date and prior-year values.

    Orders are aggregated first, so each window partition has at most one row per day.
    """
    daily_totals = (
        get_dated_live_orders(InputTables(spark, data_dir)["order"])
        .groupBy("currency", "order_day")
        .agg(
            count("*").alias("order_count"),
            zeroifnull(F.sum("amount_cents")).alias("day_cents"),
        )
    )
    currency_window = Window.partitionBy("currency").orderBy(unix_date("order_day"))
    ytd_window = Window.partitionBy("currency", year("order_day")).orderBy("order_day")
    prior_year_window = currency_window.rangeBetween(-YOY_OFFSET_DAYS, -YOY_OFFSET_DAYS)
    revenue_sum = F.sum("day_cents")
    return daily_totals.withColumns(
        {
            "cents_7d": revenue_sum.over(currency_window.rangeBetween(-6, 0)),
            "cents_28d": revenue_sum.over(currency_window.rangeBetween(-27, 0)),
            "cents_ytd": revenue_sum.over(ytd_window),
            "cents_year_ago": coalesce(revenue_sum.over(prior_year_window), lit(0)),
        }
    )


def revenue_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by destination country, city and currency.

    Addresses are deduplicated by ID, keeping the first row by country, then city, nulls last.
    """
    inputs = InputTables(spark, data_dir)
    country = upper_trimmed("country")
    city = upper_trimmed("city")
    location = struct(
        country.isNull(), country.alias("country"), city.isNull(), city.alias("city")
    )
    destinations = (
        inputs["address"]
        .groupBy("address_id")
        .agg(F.min(location).alias("place"))
        .select("address_id", "place.country", "place.city")
    )
    orders = skew_join(live_orders(inputs["order"]), destinations, "address_id", "left")
    return orders.groupBy("country", "city", "currency").agg(*_order_aggregates())


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product category and currency, with its share of the total.

    Revenue comes from line values, since an order's amount cannot be split by category. Lines
    are pre-aggregated by product before the catalog join to reduce skew from best sellers.
    """
    inputs = InputTables(spark, data_dir)
    orders = get_dated_live_orders(inputs["order"].distinct()).select(
        "order_id", format_month("order_day").alias("order_month"), "currency"
    )
    lines = (
        inputs["order_item"]
        .distinct()
        .select(
            "order_id",
            "product_id",
            line_cents("quantity", "unit_price").alias("value"),
        )
    )
    by_product = (
        skew_join(lines, orders, "order_id")
        .groupBy("order_month", "currency", "product_id")
        .agg(count("value").alias("lines"), F.sum("value").alias("cents"))
        .filter(col("lines") > 0)
    )
    categories = (
        inputs["product"].groupBy("product_id").agg(F.min("category").alias("category"))
    )
    by_category = (
        skew_join(by_product, categories, "product_id", "left")
        .groupBy("order_month", "currency", "category")
        .agg(F.sum("lines").alias("line_count"), F.sum("cents").alias("revenue_cents"))
    )
    month_total = F.sum("revenue_cents").over(
        Window.partitionBy("order_month", "currency")
    )
    return by_category.withColumn("share", try_divide("revenue_cents", month_total))


def _order_aggregates() -> list[Column]:
    return [
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("buyer_count"),
        F.sum("amount_cents").alias("revenue_cents"),
    ]
