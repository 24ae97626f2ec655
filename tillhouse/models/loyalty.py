"""Customer loyalty models: repurchase prediction and segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    datediff,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillhouse.functions.dates import today
from tillhouse.models.logistic import fit_logistic
from tillhouse.orders import get_dated_live_orders, live_orders
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

RETURN_WINDOW_DAYS = 90

_FEATURES = (
    "log_recency",
    "log_tenure",
    "log_orders",
    "log_recent_orders",
    "log_orders_missed",
)
_RECENT_HALF_LIFE_DAYS = 180


def customer_repurchase(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Estimate each customer's probability of ordering in the 90 days from `cutoff`.

    The cutoff defaults to today. The model is trained on features as of 90 days earlier, so all
    labels are known by the cutoff. `ordered_again` holds the actual outcome, for evaluation.
    """
    cutoff = cutoff or today()
    orders = materialize(
        get_dated_live_orders(
            InputTables(spark, data_dir)["order"].dropna(subset="customer_id")
        ).select("customer_id", "order_day")
    )
    train_df = _build_customer_features(orders, cutoff - timedelta(RETURN_WINDOW_DAYS))
    model = fit_logistic(train_df, _FEATURES, "ordered_again")
    probability = model.probability().alias("probability")
    return _build_customer_features(orders, cutoff).select(
        "customer_id", "ordered_again", probability
    )


def customer_segments(
    spark: SparkSession, data_dir: str, run_date: date | None = None, count: int = 5
) -> DataFrame:
    """Cluster customers by k-means on their standardised log recency, tenure and order count."""
    age = datediff(lit(run_date or today()), "order_day")
    customers = materialize(
        live_orders(
            InputTables(spark, data_dir)["order"]
            .dropna(subset="customer_id")
            .distinct()
        )
        .filter(age > 0)
        .groupBy("customer_id")
        .agg(
            F.min(age).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            F.count("*").alias("order_count"),
        )
    )
    features = [log1p(name) for name in ("recency_days", "tenure_days", "order_count")]
    means, stddevs = customers.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))
    scaled = [
        (col - mean) / (stddev or 1)
        for col, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=count, seed=1, tol=0.01, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")


def _build_customer_features(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Return customer features from orders before `as_of_date`, with the `ordered_again` label."""
    age = datediff(lit(as_of_date), "order_day")
    past_age = when(age > 0, age)
    recency = F.min(past_age)
    tenure = F.max(past_age)
    order_count = F.count(past_age)
    daily_rate = order_count / (tenure - recency + RETURN_WINDOW_DAYS)
    recent_orders = F.sum(F.pow(0.5, past_age / _RECENT_HALF_LIFE_DAYS))
    return (
        orders.groupBy("customer_id")
        .agg(
            bool_or(age.between(1 - RETURN_WINDOW_DAYS, 0)).alias("ordered_again"),
            log1p(recency).alias("log_recency"),
            log1p(tenure).alias("log_tenure"),
            log1p(order_count).alias("log_orders"),
            log1p(recent_orders).alias("log_recent_orders"),
            log1p(daily_rate * recency).alias("log_orders_missed"),
        )
        .dropna(subset="log_recency")
    )
