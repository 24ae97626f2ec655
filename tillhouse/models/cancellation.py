"""Order cancellation risk model."""

from __future__ import annotations

import math
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    lit,
    log,
    log1p,
    sin,
    zeroifnull,
)

from tillhouse.functions.dates import today, utc_date, utc_hour
from tillhouse.models.logistic import LogisticModel, fit_logistic
from tillhouse.operators.joins import skew_join
from tillhouse.orders import parse_orders
from tillhouse.schema import ORDER_CANCELED
from tillhouse.sources.files import Files, join_path
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

FEATURES = (
    "relative_amount",
    "log_lines",
    "currency_odds",
    "customer_odds",
    *[f"{trig_fn}_{harmonic}" for harmonic in (1, 2, 3) for trig_fn in ("sin", "cos")],
)

# Smoothing: at this many orders, a customer's own rate and the currency's rate have equal weight.
_PRIOR_ORDERS = 10
_MODEL_FILE = "regression.json"
_LABEL_MATURITY_PERIOD = timedelta(days=28)


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Train and save a model on the orders before `cutoff`, then score the remaining orders.

    The cutoff defaults to four weeks ago, since more recent orders may still be canceled.
    Each run saves its model in a new version directory under `<lake>/_models/cancellation`.
    """
    inputs = InputTables(spark, data_dir)
    base_dir = join_path(inputs.lake(lake_root).root, "_models", "cancellation")
    versions = [
        int(name)
        for name in Files(spark, base_dir).folders_in(base_dir)
        if name.isdigit()
    ]
    model_dir = join_path(base_dir, str(max(versions, default=0) + 1))
    orders = materialize(build_order_examples(inputs["order"], inputs["order_item"]))
    is_training = utc_date("ordered_at") < (cutoff or today() - _LABEL_MATURITY_PERIOD)
    train(orders.filter(is_training), model_dir)
    return score(orders.filter(~is_training), model_dir).select(
        "order_id", "canceled", "risk"
    )


def build_order_examples(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return one row per order with the attributes known at order time and the `canceled` label."""
    line_counts = order_items.groupBy("order_id").agg(
        log1p(count("*")).alias("log_lines")
    )
    return (
        parse_orders(orders)
        .dropna(subset=["order_id", "status_code", "ordered_at"])
        .groupBy("order_id")
        .agg(
            F.min("ordered_at").alias("ordered_at"),
            F.min("customer_id").alias("customer_id"),
            coalesce(F.min("currency"), lit("")).alias("currency"),
            log(F.max("amount_cents")).alias("log_amount"),
            bool_or(col("status_code") == ORDER_CANCELED).alias("canceled"),
        )
        .join(line_counts, "order_id", "left")
        .fillna(0, "log_lines")
    )


def train(orders: DataFrame, model_dir: str) -> None:
    """Fit the model and save it, with currency and customer statistics, in a new directory."""
    cancel_count = count_if("canceled")
    orders.groupBy("currency").agg(
        ((cancel_count + 1) / (count("*") + _PRIOR_ORDERS)).alias("currency_rate"),
        avg("log_amount").alias("usual_log_amount"),
    ).write.parquet(join_path(model_dir, "currencies"))
    orders.groupBy("customer_id").agg(
        count("*").alias("orders"), cancel_count.alias("cancels")
    ).write.parquet(join_path(model_dir, "customers"))

    # Exclude each order from its own customer's statistics to avoid target leakage.
    examples = _with_history_stats(orders, model_dir).withColumns(
        {
            "orders": col("orders") - 1,
            "cancels": col("cancels") - col("canceled").cast("int"),
        }
    )
    model = fit_logistic(_with_features(examples), FEATURES, "canceled")
    Files(orders.sparkSession, model_dir).create_json(
        model_dir, _MODEL_FILE, asdict(model)
    )


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add `risk` to the output of `build_order_examples`, using only the saved model."""
    params = Files(orders.sparkSession, model_dir).read_json(
        join_path(model_dir, _MODEL_FILE)
    )
    risk = LogisticModel(**params).probability()
    return _with_features(_with_history_stats(orders, model_dir)).select(
        *orders.columns, risk.alias("risk")
    )


def _with_history_stats(orders: DataFrame, model_dir: str) -> DataFrame:
    for table_name, join_key in (
        ("currencies", "currency"),
        ("customers", "customer_id"),
    ):
        stats = orders.sparkSession.read.parquet(join_path(model_dir, table_name))
        orders = skew_join(orders, stats, join_key, "left")
    return orders


def _with_features(orders: DataFrame) -> DataFrame:
    base_rate = coalesce("currency_rate", lit(1 / _PRIOR_ORDERS))
    customer_rate = (zeroifnull("cancels") + _PRIOR_ORDERS * base_rate) / (
        zeroifnull("orders") + _PRIOR_ORDERS
    )
    hour_angle = utc_hour("ordered_at") * (2 * math.pi / 24)
    return orders.withColumns(
        {
            "relative_amount": zeroifnull(col("log_amount") - col("usual_log_amount")),
            "currency_odds": _log_odds(base_rate),
            "customer_odds": _log_odds(customer_rate) - _log_odds(base_rate),
            **{f"sin_{harmonic}": sin(hour_angle * harmonic) for harmonic in (1, 2, 3)},
            **{f"cos_{harmonic}": cos(hour_angle * harmonic) for harmonic in (1, 2, 3)},
        }
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
