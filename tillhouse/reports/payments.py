"""The silver payment table and reports that reconcile payments with orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import format_month
from tillhouse.functions.readings import cents, flag
from tillhouse.functions.text import lower_trimmed
from tillhouse.operators.joins import skew_join, skew_left_join, semi_join
from tillhouse.orders import order_day, parse_orders
from tillhouse.plans.silver import with_status_label
from tillhouse.schema import ORDER_CANCELED
from tillhouse.sources.lake import SILVER, InputTables

SILVER_PAYMENTS = "payment_silver"


def parse_payments(payments: DataFrame) -> DataFrame:
    """Parse raw payment attempts into typed columns without filtering or deduplicating."""
    return payments.select(
        "payment_id",
        "order_id",
        "payment_method_id",
        cents("amount").alias("amount_cents"),
        flag("success").alias("succeeded"),
    )


def silver_payments(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return distinct payment attempts enriched with card brand, payer and order."""
    inputs = InputTables(spark, data_dir)
    methods = (
        inputs["payment_method"]
        .distinct()
        .select(
            "payment_method_id",
            lower_trimmed("payment_method").alias("brand"),
            col("customer_id").alias("payer_id"),
        )
    )
    labeled_orders = with_status_label(
        inputs["order"].distinct(), inputs["order_status_lookup"], "order_status"
    )
    orders = labeled_orders.select(
        "order_id",
        col("customer_id").alias("buyer_id"),
        "order_status",
        "currency",
        order_day().alias("order_day"),
    )
    payments = parse_payments(inputs["payment"].distinct())
    payments = skew_left_join(
        payments, methods, "payment_method_id", sampled=inputs["payment_method"]
    )
    payments = skew_left_join(payments, orders, "order_id", sampled=inputs["order"])
    payments = payments.withColumn("other_payer", col("payer_id") != col("buyer_id"))
    return inputs.lake(lake_root).store(SILVER, SILVER_PAYMENTS, payments)


def order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount due (zero if canceled) with its successful payments."""
    inputs = InputTables(spark, data_dir)
    is_canceled = bool_or(col("status_code") == ORDER_CANCELED)
    amounts_due = (
        parse_orders(inputs["order"].dropna(subset="order_id"))
        .groupBy("order_id")
        .agg(when(is_canceled, 0).otherwise(F.max("amount_cents")).alias("due_cents"))
        .withColumn("has_order", lit(True))
    )
    amounts_paid = (
        parse_payments(inputs["payment"].dropna(subset="order_id").distinct())
        .filter("succeeded")
        .groupBy("order_id")
        .agg(
            count("amount_cents").alias("payment_count"),
            F.sum("amount_cents").alias("paid_cents"),
        )
        .filter(col("payment_count") > 0)
    )
    due = col("due_cents")
    paid = col("paid_cents")
    state = (
        when(col("has_order").isNull(), "no_order")
        .when(due.isNull(), "unreadable")
        .when(paid == due, "settled")
        .when(paid > due, "overpaid")
        .when(col("payment_count") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        amounts_due.join(amounts_paid, "order_id", "full")
        .fillna(0, ["payment_count", "paid_cents"])
        .select("order_id", due, "payment_count", paid, state.alias("state"))
    )


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders charged the same amount more than once on the same payment method.

    `exceeds_order` distinguishes a double charge from equal installments.
    """
    inputs = InputTables(spark, data_dir)
    duplicates = (
        parse_payments(inputs["payment"])
        .dropna()
        .filter(col("succeeded") & (col("amount_cents") > 0))
        .distinct()
        .groupBy("order_id", "payment_method_id", "amount_cents")
        .agg(
            count("*").alias("charge_count"),
            F.min("payment_id").alias("first_payment_id"),
        )
        .filter(col("charge_count") > 1)
    )
    total_charged = col("charge_count").cast("decimal(19,0)") * col("amount_cents")
    return skew_join(
        duplicates, _summarize_orders(inputs["order"]), "order_id", "left"
    ).select(
        *duplicates.columns, (total_charged > col("order_cents")).alias("exceeds_order")
    )


def payment_brand_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, success rate and amount collected by card brand, order month, currency."""
    inputs = InputTables(spark, data_dir)
    brands = (
        inputs["payment_method"]
        .groupBy("payment_method_id")
        .agg(F.min(lower_trimmed("payment_method")).alias("brand"))
    )
    payments = parse_payments(inputs["payment"].distinct())
    payments = skew_join(payments, brands, "payment_method_id", "left")
    succeeded = col("succeeded")
    return (
        skew_join(payments, _summarize_orders(inputs["order"]), "order_id", "left")
        .groupBy("brand", "order_month", "currency")
        .agg(
            count("*").alias("attempts"),
            count_if(succeeded).alias("successes"),
            count_if(~succeeded).alias("failures"),
            try_divide(count_if(succeeded), count(succeeded)).alias("success_rate"),
            zeroifnull(F.sum(when(succeeded, col("amount_cents")))).alias(
                "collected_cents"
            ),
        )
    )


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery rate of orders with a failed payment, per order month and currency.

    Canceled orders and orders without a parseable, positive amount are excluded. An order is
    recovered once its successful payments cover the amount due. `lost_cents` is the outstanding
    balance of the unrecovered orders, which better payment retries could recover.
    """
    inputs = InputTables(spark, data_dir)
    failed_payments = parse_payments(inputs["payment"]).filter(~col("succeeded"))
    billable_orders = order_payment_balance(spark, data_dir).filter(
        col("due_cents") > 0
    )
    shortfall = greatest(col("due_cents") - col("paid_cents"), lit(0))
    recovered_count = count_if(shortfall == 0)
    return (
        semi_join(billable_orders, failed_payments, "order_id")
        .join(_summarize_orders(inputs["order"]), "order_id")
        .groupBy("order_month", "currency")
        .agg(
            count("*").alias("failed_orders"),
            recovered_count.alias("recovered_orders"),
            (recovered_count / count("*")).alias("recovery_rate"),
            F.sum(shortfall).alias("lost_cents"),
        )
    )


def _summarize_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order ID, so that duplicate orders do not fan out payment joins."""
    return (
        parse_orders(orders)
        .groupBy("order_id")
        .agg(
            format_month(F.min("order_day")).alias("order_month"),
            F.min("currency").alias("currency"),
            F.max("amount_cents").alias("order_cents"),
        )
    )
