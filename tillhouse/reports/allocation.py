"""Allocation of order amounts to order lines in exact cents, by the largest remainder method."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.readings import line_cents
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import sum_before, with_window_columns_by_id
from tillhouse.operators.skew import find_hot_keys
from tillhouse.orders import parse_orders
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

_OUTPUT_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "currency",
    "weight_cents",
)


def order_amount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's amount to its distinct lines so it can be aggregated by product.

    Lines are weighted by value, or equally if no line has a positive value. Each share is rounded
    down and the leftover cents go to the lines with the largest remainders, so the shares sum
    exactly to the order amount. The allocation is null if the order has no parseable amount.
    """
    inputs = InputTables(spark, data_dir)
    shares = materialize(_compute_floor_shares(inputs["order_item"], inputs["order"]))
    amount = col("amount_cents")
    priced = shares.dropna(subset="amount_cents")
    leftover_cents = priced.groupBy("order_id").agg(
        (F.max(F.abs(amount)) - F.sum("share")).alias("spare")
    )
    sort_order = [desc("remainder"), "order_item_id", "product_id", "weight_cents"]
    hot_keys = find_hot_keys(priced, "order_id")
    ranked = with_window_columns_by_id(
        priced, "order_id", sort_order, hot_keys, ahead=sum_before(lit(1))
    )
    share = col("share") + (zeroifnull("ahead") < col("spare")).cast("int")
    allocated = skew_join(ranked, leftover_cents, "order_id").select(
        *_OUTPUT_COLUMNS,
        when(amount < 0, -share).otherwise(share).alias("allocated_cents"),
    )
    unpriced = shares.filter(amount.isNull()).select(*_OUTPUT_COLUMNS)
    return allocated.unionByName(unpriced, allowMissingColumns=True)


def _compute_floor_shares(raw_lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    weight = greatest(line_cents("quantity", "unit_price"), lit(0)).alias(
        "weight_cents"
    )
    lines = materialize(raw_lines.distinct().select(*_OUTPUT_COLUMNS[:3], weight))
    orders = (
        parse_orders(raw_orders)
        .groupBy("order_id")
        .agg(
            F.max("amount_cents").alias("amount_cents"),
            F.min("currency").alias("currency"),
        )
    )
    decimal_weight = col("weight_cents").cast("decimal(19,0)")
    totals = lines.groupBy("order_id").agg(
        F.sum(decimal_weight).alias("total"), count("*").alias("line_count")
    )
    has_weight = col("total") > 0
    numerator = F.abs("amount_cents").cast("decimal(14,0)") * when(
        has_weight, decimal_weight
    ).otherwise(1)
    denominator = when(has_weight, col("total")).otherwise(col("line_count"))
    return skew_join(lines, orders.join(totals, "order_id"), "order_id", "left").select(
        *_OUTPUT_COLUMNS,
        "amount_cents",
        call_function("div", numerator, denominator).alias("share"),
        (numerator % denominator).alias("remainder"),
    )
