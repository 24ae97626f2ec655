"""Customer reports: overview, payment preference, RFM, retention and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    lag,
    lit,
    median,
    min_by,
    posexplode,
    regexp_replace,
    size,
    struct,
    trunc,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import format_month, today
from tillhouse.functions.readings import flag
from tillhouse.functions.text import lower_trimmed
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import sum_before, with_window_columns
from tillhouse.orders import get_dated_live_orders, is_live, live_orders, get_purchases
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

MAX_SCORE = 5


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with order cadence and counts of related entities.

    The counts cover distinct addresses, payment methods, orders, products and failed payments.
    """
    inputs = InputTables(spark, data_dir)
    orders = inputs["order"]
    methods = inputs["payment_method"].select("customer_id", "payment_method_id")
    customer_orders = orders.filter(is_live()).select("order_id", "customer_id")
    purchases = get_purchases(inputs["order_item"], customer_orders)
    failed_payments = inputs["payment"].filter(~flag("success"))
    customer_failures = skew_join(
        failed_payments, methods.distinct(), "payment_method_id"
    )
    ids_by_metric = {
        "address_count": inputs["address"].select("customer_id", "address_id"),
        "method_count": methods,
        "order_count": customer_orders.select("customer_id", "order_id"),
        "product_count": purchases.select("customer_id", "product_id"),
        "failed_payments": customer_failures.select("customer_id", "payment_id"),
    }
    tagged_ids = union_all(
        ids.toDF("customer_id", "id").withColumn("kind", lit(kind))
        for kind, ids in enumerate(ids_by_metric.values())
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(name)
        for kind, name in enumerate(ids_by_metric)
    ]
    counts = tagged_ids.dropna().distinct().groupBy("customer_id").agg(*count_exprs)
    return (
        inputs["customer"]
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min("customer_name").alias("customer_name"))
        .join(counts, "customer_id", "left")
        .fillna(0, list(ids_by_metric))
        .join(_summarize_order_cadence(orders), "customer_id", "left")
    )


def customer_preferred_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one active payment method per customer, preferring a default, then the most used."""
    inputs = InputTables(spark, data_dir)
    use_counts = (
        inputs["payment"]
        .filter(flag("success"))
        .groupBy("payment_method_id")
        .agg(count_distinct("payment_id").alias("use_count"))
    )
    active_methods = (
        inputs["payment_method"]
        .dropna(subset=["payment_method_id", "customer_id"])
        .filter(~flag("is_active").eqNullSafe(False))
        .select(
            "customer_id",
            "payment_method_id",
            lower_trimmed("payment_method").alias("brand"),
            flag("is_default").eqNullSafe(True).alias("is_default"),
        )
    )
    method = struct("payment_method_id", "brand", "is_default", "use_count")
    sort_key = struct(
        ~col("is_default"),
        -col("use_count"),
        "payment_method_id",
        isnull("brand"),
        "brand",
    )
    return (
        skew_join(active_methods, use_counts, "payment_method_id", "left")
        .fillna(0, "use_count")
        .groupBy("customer_id")
        .agg(min_by(method, sort_key).alias("method"))
        .select("customer_id", "method.*")
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM) per currency.

    A score is the customer's quintile within the currency, based on the number of customers with
    a strictly worse value, so ties get the same score.
    """
    run_date = run_date or today()
    customers = materialize(
        live_orders(
            InputTables(spark, data_dir)["order"]
            .dropna(subset="customer_id")
            .distinct()
        )
        .filter(col("order_day") < run_date)
        .groupBy("customer_id", "currency")
        .agg(
            datediff(lit(run_date), F.max("order_day")).alias("recency_days"),
            count("*").alias("order_count"),
            zeroifnull(F.sum("amount_cents")).alias("spend_cents"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("spend_cents"),
    }
    # Wrap the currency in a struct to make the join key null-safe.
    keyed_customers = customers.withColumn("peers", struct("currency"))

    def compute_score(name: str) -> Column:
        return (
            size(F.filter(name, lambda threshold: metrics[name] > threshold)) + 1
        ).alias(name)

    thresholds = materialize(_compute_score_thresholds(keyed_customers, metrics))
    return skew_join(keyed_customers, thresholds, "peers").select(
        *customers.columns, *map(compute_score, metrics)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    month = col("month")
    first_month = col("first_month")
    months_since = (
        (year(month) - year(first_month)) * 12 + F.month(month) - F.month(first_month)
    )
    active_counts = (
        get_dated_live_orders(
            InputTables(spark, data_dir)["order"].dropna(subset="customer_id")
        )
        .select("customer_id", trunc("order_day", "month").alias("month"))
        .distinct()
        .withColumn("first_month", F.min(month).over(Window.partitionBy("customer_id")))
        .groupBy(
            format_month(first_month).alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared email address or phone number.

    Each account is linked only to the minimum customer ID with the same contact, so the edge
    count is linear rather than quadratic in the number of accounts that share a contact.
    """
    accounts = InputTables(spark, data_dir)["customer"].dropna(subset="customer_id")
    contact_values = array(
        lower_trimmed("email"), regexp_replace("phone", "[^0-9]+", "")
    )
    contacts = accounts.select(
        "customer_id", posexplode(contact_values).alias("kind", "contact")
    ).filter(col("contact") != "")
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter(col("first_id") != col("last_id"))
    )
    edges = skew_join(contacts, shared_contacts, ["kind", "contact"]).select(
        "customer_id", "first_id"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")
    component_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return (
        accounts.select("customer_id")
        .distinct()
        .join(skew_join(components, component_sizes, "group_id"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _summarize_order_cadence(orders: DataFrame) -> DataFrame:
    """Return each customer's first and last order date and median gap between order dates.

    Dates are deduplicated first, so each window partition has at most one row per day.
    """
    previous_order_day = lag("order_day").over(
        Window.partitionBy("customer_id").orderBy("order_day")
    )
    return (
        live_orders(orders)
        .select("customer_id", "order_day")
        .distinct()
        .withColumn("gap", datediff("order_day", previous_order_day))
        .groupBy("customer_id")
        .agg(
            F.min("order_day").alias("first_order_day"),
            F.max("order_day").alias("last_order_day"),
            median("gap").alias("median_gap_days"),
        )
    )


def _compute_score_thresholds(
    customers: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    """Return the four thresholds to exceed for scores 2 to 5, per `peers` group and metric."""
    group_keys = ["peers", "score"]
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    value_counts = (
        customers.unpivot("peers", metric_columns, "score", "merit")
        .groupBy(*group_keys, "merit")
        .count()
    )
    ranked = with_window_columns(
        value_counts, group_keys, ["merit"], worse=sum_before("count")
    ).fillna(0, "worse")
    group_sizes = customers.groupBy("peers").agg(count("*").alias("size"))
    lower_count = col("worse")
    scaled_cutoff = col("step") * col("size")
    return (
        skew_join(ranked, group_sizes, "peers")
        .withColumn("step", explode(lit(list(range(1, MAX_SCORE)))))
        .filter(
            (MAX_SCORE * lower_count < scaled_cutoff)
            & (scaled_cutoff <= MAX_SCORE * (lower_count + col("count")))
        )
        .groupBy("peers")
        .agg(
            *[
                collect_list(when(col("score") == name, col("merit"))).alias(name)
                for name in metrics
            ]
        )
    )
