"""Backlog aging report for undelivered order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, greatest, lit, when

from tillhouse.functions.dates import today
from tillhouse.functions.readings import code, number
from tillhouse.operators.joins import skew_join
from tillhouse.orders import live_orders
from tillhouse.schema import LINE_OPEN_CODES
from tillhouse.sources.lake import InputTables

# Inclusive lower bound of each age bucket, in days.
AGE_BUCKETS = (0, 3, 7, 14, 30, 90)


def open_line_backlog(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Aggregate the undelivered lines of live orders by status and age bucket.

    Each row has line, order and unit counts. A line's age is the number of days from its order's
    earliest date to the run date. `min_age_days` is the bucket's lower bound, and is null for
    orders that are undated or dated after the run date.
    """
    inputs = InputTables(spark, data_dir)
    lines = (
        inputs["order_item"]
        .filter(code("status").isin(*LINE_OPEN_CODES))
        .distinct()
        .select(
            "order_id",
            code("status").alias("status_code"),
            number("quantity").alias("units"),
        )
    )
    orders = (
        live_orders(inputs["order"])
        .groupBy("order_id")
        .agg(F.min("order_day").alias("day"))
    )
    age_days = datediff(lit(run_date or today()), "day")
    age_bucket = greatest(
        *[when(age_days >= min_age, min_age) for min_age in AGE_BUCKETS]
    )
    return (
        skew_join(lines, orders, "order_id")
        .groupBy("status_code", age_bucket.alias("min_age_days"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("units").alias("units"),
            F.min("day").alias("oldest_order_day"),
        )
    )
