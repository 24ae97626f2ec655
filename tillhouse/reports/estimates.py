"""Approximate reports built on sketches with bounded error and bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
    xxhash64,
)

from tillhouse.functions.dates import format_month, format_year
from tillhouse.orders import get_dated_live_orders, live_orders, get_purchases
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.lake import SILVER, InputTables

DAILY_BUYER_SKETCHES = "daily_buyer_sketch"
ROLLING_DAYS = (1, 7, 28)

# 2^12 HyperLogLog registers give a standard error of 1.6% in at most 4 kB.
_HLL_LG_CONFIG_K = 12
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# With this many counters, the frequent-items sketch's error is at most 0.011% of the row count.
_MAX_TRACKED_PRODUCTS = 20_000
# Leaves a margin for sketch error, so that products above 0.1% of lines are always reported and
# products below 0.05% never are.
_HEAVY_HITTER_THRESHOLD = 0.00075


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product by year, and overall by merging the yearly sketches."""
    inputs = InputTables(spark, data_dir)
    year = trunc("order_day", "year").alias("year")
    purchases = get_purchases(inputs["order_item"], live_orders(inputs["order"]), year)
    yearly_sketches = purchases.groupBy("product_id", "year").agg(_buyer_sketch())
    return (
        yearly_sketches.withColumn(
            "period_name", explode(array(format_year("year"), lit("all")))
        )
        .groupBy("product_id", "period_name")
        .agg(_estimate_distinct_count(col("sketch")).alias("buyers"))
    )


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate rolling 1-, 7- and 28-day distinct buyers."""
    inputs = InputTables(spark, data_dir)
    orders = get_dated_live_orders(inputs["order"].dropna(subset="customer_id"))
    sketches = orders.groupBy("order_day").agg(_buyer_sketch())
    return estimate_rolling_buyers(
        inputs.lake(lake_root).store(SILVER, DAILY_BUYER_SKETCHES, sketches)
    )


def estimate_rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers for the rolling windows ending on each day that has a sketch."""
    day_offset = col("age")
    rolling_estimates = [
        _estimate_distinct_count(when(day_offset < days, col("sketch"))).alias(
            f"buyers_{days}d"
        )
        for days in ROLLING_DAYS
    ]
    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(date_add("order_day", day_offset).alias("order_day"))
        .agg(*rolling_estimates)
        .filter(col("buyers_1d") > 0)
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per currency and month."""
    percentiles = percentile_approx("amount", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY)
    return (
        get_dated_live_orders(InputTables(spark, data_dir)["order"])
        .groupBy("currency", format_month("order_day").alias("order_month"))
        .agg(
            count("amount").alias("order_count"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
        .filter(col("order_count") > 0)
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products on over 0.1% of order lines) in one scan with fixed memory.

    Each task builds a frequent-items sketch. Only the sketches are shuffled, and they are merged
    in two stages so that no single task has to merge them all.
    """
    top_k = int(1 / _HEAVY_HITTER_THRESHOLD) * 2
    sketch_sql = f"approx_top_k_accumulate(product_id, {_MAX_TRACKED_PRODUCTS})"
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS}), {top_k})"
    summary = (
        InputTables(spark, data_dir)["order_item"]
        .dropna(subset="product_id")
        .groupBy(spark_partition_id() % get_shuffle_partitions(spark))
        .agg(expr(sketch_sql).alias("sketch"), count("*").alias("lines"))
        .groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("frequent"), F.sum("lines").alias("total_lines"))
    )
    return summary.select(
        inline("frequent").alias("product_id", "line_estimate"), "total_lines"
    ).filter(col("line_estimate") > _HEAVY_HITTER_THRESHOLD * col("total_lines"))


def _buyer_sketch() -> Column:
    # Hash the ID first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
