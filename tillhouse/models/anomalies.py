"""Anomaly scoring of payments relative to each customer's payment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import with_exclusive_cumsum
from tillhouse.orders import parse_orders
from tillhouse.reports.payments import parse_payments
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

# Prior strength: a customer's history weighs as much as the currency-wide prior at this many payments.
_PRIOR_PAYMENTS = 5
_MIN_VARIANCE = 0.01


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every distinct payment attempt for fraud checks; `place` 1 is most anomalous.

    The score is the sum of four negative log-likelihoods, given the customer's other payments in
    that currency: of the amount, the order's failed attempts, the payment method, and that method
    belonging to another customer. `main_reason` names the largest component.
    """
    attempts = materialize(
        _attribute_attempts_to_customers(InputTables(spark, data_dir))
    )
    components = _anomaly_score_components()
    reasons = [
        struct(col(f"{n}_surprise").alias("size"), lit(n).alias("name"))
        for n in components
    ]
    scored = (
        _with_group_stats(attempts)
        .select(
            "payment_id",
            "order_id",
            "customer_id",
            "payment_method_id",
            "amount_cents",
            *[
                component.alias(f"{name}_surprise")
                for name, component in components.items()
            ],
        )
        .withColumn("score", sum(col(f"{name}_surprise") for name in components))
        .withColumn("main_reason", when(col("score") > 0, greatest(*reasons)["name"]))
    )
    sort_keys = [
        desc("score"),
        "payment_id",
        "order_id",
        "payment_method_id",
        "amount_cents",
    ]
    ranked = with_exclusive_cumsum(materialize(scored), [], sort_keys, lit(1), "place")
    return ranked.withColumn("place", col("place") + 1)


def _attribute_attempts_to_customers(inputs: InputTables) -> DataFrame:
    """Attribute each attempt to its order's customer, falling back to the payment method's owner."""
    orders = (
        parse_orders(inputs["order"])
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("buyer_id"), F.min("currency").alias("currency")
        )
    )
    owners = (
        inputs["payment_method"]
        .groupBy("payment_method_id")
        .agg(F.min("customer_id").alias("owner"))
    )
    payments = parse_payments(inputs["payment"].distinct())
    attempts = skew_join(payments, orders, "order_id", "left")
    return skew_join(attempts, owners, "payment_method_id", "left").select(
        "payment_id",
        "order_id",
        "payment_method_id",
        "amount_cents",
        coalesce("buyer_id", "owner").alias("customer_id"),
        coalesce("currency", lit("")).alias("currency"),
        log("amount_cents").alias("size"),
        col("succeeded").eqNullSafe(False).cast("int").alias("failed"),
        (col("buyer_id") != col("owner"))
        .eqNullSafe(True)
        .cast("int")
        .alias("borrowed"),
    )


def _with_group_stats(attempts: DataFrame) -> DataFrame:
    """Join per-currency, per-customer, per-method and per-order aggregates onto each attempt."""
    totals = struct(
        count("*").alias("attempts"),
        count("size").alias("sized"),
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("size", "failed", "borrowed")
        ],
    )
    currency_stats = attempts.groupBy("currency").agg(
        totals.alias("everyone"), var_pop("size").alias("variance")
    )
    aggs_by_keys = {
        ("customer_id", "currency"): totals.alias("customer"),
        ("customer_id", "currency", "payment_method_id"): count("*").alias(
            "method_uses"
        ),
        ("order_id",): F.sum("failed").alias("order_failures"),
    }
    enriched = skew_join(attempts, materialize(currency_stats), "currency")
    for keys, agg_expr in aggs_by_keys.items():
        enriched = skew_join(
            enriched, attempts.groupBy(*keys).agg(agg_expr), keys, "left"
        )
    return enriched


def _anomaly_score_components() -> dict[str, Column]:
    currency_stats = col("everyone")
    customer_stats = col("customer")
    failures = coalesce("order_failures", "failed")

    def smoothed_mean(
        total_field: str, count_field: str, current_value: Column, prior: Column
    ) -> Column:
        """Return the customer's leave-one-out mean, shrunk towards the prior."""
        other_total = greatest(customer_stats[total_field] - current_value, lit(0))
        other_count = zeroifnull(customer_stats[count_field] - 1)
        return (other_total + _PRIOR_PAYMENTS * prior) / (other_count + _PRIOR_PAYMENTS)

    def neg_log_likelihood(event: str, event_count: Column) -> Column:
        prior = (currency_stats[event] + 1) / (currency_stats["attempts"] + 2)
        return event_count * F.abs(
            log(smoothed_mean(event, "attempts", event_count, prior))
        )

    log_amount = col("size")
    expected_log_amount = smoothed_mean(
        "size",
        "sized",
        log_amount,
        try_divide(currency_stats["size"], currency_stats["sized"]),
    )
    variance = greatest("variance", lit(_MIN_VARIANCE))
    return {
        "amount": zeroifnull((log_amount - expected_log_amount) ** 2 / (2 * variance)),
        "retry": neg_log_likelihood("failed", failures),
        "method": zeroifnull(log(customer_stats["attempts"] / col("method_uses"))),
        "payer": neg_log_likelihood("borrowed", col("borrowed")),
    }
