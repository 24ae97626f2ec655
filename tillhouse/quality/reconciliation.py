"""Reconciliation checks across tables and reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    get,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import today
from tillhouse.functions.readings import cents, code, line_cents
from tillhouse.operators.joins import with_membership_flag
from tillhouse.orders import daily_order_counts, is_live, is_sold, order_day
from tillhouse.plans.silver import with_status_label
from tillhouse.schema import (
    LINE_CANCELED,
    LINE_DELIVERED,
    LINE_OPEN_CODES,
    ORDER_CANCELED,
    ORDER_FULFILLED,
    ORDER_OPEN,
)
from tillhouse.sources.lake import InputTables

BASELINE_WEEKS = 8


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily reports with the product reports, counting missing orders by day and cause.

    The product reports exclude an order if its status has no label or if it has no lines.
    """
    inputs = InputTables(spark, data_dir)
    live_orders = inputs["order"].filter(is_live())
    orders = with_status_label(
        live_orders, inputs["order_status_lookup"], "order_status"
    ).select(
        "order_id",
        order_day().alias("order_day"),
        cents("order_amount").alias("amount_cents"),
        is_sold().eqNullSafe(True).alias("labelled"),
    )
    has_label = col("labelled")
    has_lines = col("has_lines")
    unreported_cents = when(~(has_label & has_lines), col("amount_cents"))
    return (
        with_membership_flag(orders, inputs["order_item"], "order_id", "has_lines")
        .groupBy("order_day")
        .agg(
            F.count("*").alias("live_orders"),
            count_if(~has_label).alias("unlabelled_orders"),
            count_if(has_label & ~has_lines).alias("lineless_orders"),
            count_if(has_label & has_lines).alias("reported_orders"),
            zeroifnull(F.sum(unreported_cents)).alias("unreported_cents"),
        )
    )


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's amount with the total of its deduplicated lines."""
    inputs = InputTables(spark, data_dir)
    orders = (
        inputs["order"]
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max(cents("order_amount")).alias("order_cents"))
    )
    line_totals = (
        inputs["order_item"]
        .distinct()
        .select("order_id", line_cents("quantity", "unit_price").alias("value"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            when(F.count("value") == F.count("*"), F.sum("value")).alias("line_cents"),
        )
    )
    amounts_match = col("order_cents") == col("line_cents")
    check_result = (
        when(col("line_count") == 0, "no_lines")
        .when(amounts_match.isNull(), "unreadable")
        .when(amounts_match, "match")
        .otherwise("mismatch")
    )
    joined = orders.join(line_totals, "order_id", "left").fillna(0, "line_count")
    return joined.withColumn("verdict", check_result)


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's status from its deduplicated lines and compare it with the source value."""
    inputs = InputTables(spark, data_dir)
    orders = (
        inputs["order"]
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max(code("status")).alias("status_code"))
    )
    line_status = col("line_code")
    status_conditions = {
        "open_lines": line_status.isin(*LINE_OPEN_CODES),
        "canceled_lines": line_status == LINE_CANCELED,
        "delivered_lines": line_status == LINE_DELIVERED,
        "unknown_lines": line_status.isNull()
        | ~line_status.isin(*LINE_OPEN_CODES, LINE_CANCELED, LINE_DELIVERED),
    }
    derived_status = (
        when(col("unknown_lines") > 0, None)
        .when(col("open_lines") > 0, ORDER_OPEN)
        .when(col("delivered_lines") > 0, ORDER_FULFILLED)
        .otherwise(ORDER_CANCELED)
    )
    status_counts = (
        inputs["order_item"]
        .distinct()
        .select("order_id", code("status").alias("line_code"))
        .groupBy("order_id")
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            ]
        )
        .withColumn("implied_code", derived_status)
    )
    joined = orders.join(status_counts, "order_id", "left").fillna(
        0, list(status_conditions)
    )
    return joined.withColumn("agrees", col("status_code") == col("implied_code"))


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Flag days with an order count over twice, or under half, that weekday's trailing median.

    Each day's count is exploded onto the same weekday of the next eight weeks to build their
    baselines. This also surfaces days with no orders, such as outages, without a calendar table.
    """
    daily_counts = daily_order_counts(InputTables(spark, data_dir)["order"])
    weeks_ahead = col("weeks_ahead")
    count = col("order_count")
    baseline = col("baseline")
    prior_counts = sort_array(collect_list(when(weeks_ahead > 0, count)), asc=False)
    middle_values = [
        zeroifnull(get(prior_counts, BASELINE_WEEKS // 2 + offset))
        for offset in (-1, 0)
    ]
    daily_stats = (
        daily_counts.withColumn(
            "weeks_ahead", explode(lit(list(range(BASELINE_WEEKS + 1))))
        )
        .groupBy(date_add("order_day", 7 * weeks_ahead).alias("order_day"))
        .agg(
            F.sum(when(weeks_ahead == 0, count).otherwise(0)).alias("order_count"),
            ((middle_values[0] + middle_values[1]) / 2).alias("baseline"),
        )
    )
    alert = when(count > 2 * baseline, "high").when(2 * count < baseline, "low")
    active_days = daily_stats.filter(
        (col("order_day") < (run_date or today())) & (count + baseline > 0)
    )
    return active_days.withColumn("alert", alert.otherwise("normal"))
