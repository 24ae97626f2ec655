"""Reports on the CDC feeds: status timelines and late-arriving changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, struct

from tillhouse.changes.merge import CDC_TABLE_COLUMNS
from tillhouse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_date,
)
from tillhouse.functions.readings import code
from tillhouse.operators.joins import union_all, with_membership_flag
from tillhouse.operators.ordered import (
    following,
    last_before,
    min_before,
    filter_state_changes,
    with_window_columns_by_id,
    top_n_per_group,
)
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.skew import find_hot_keys
from tillhouse.schema import CHANGE_SORT_COLUMNS, DELETE, LINE_SHIPPED, ORDER_CANCELED
from tillhouse.sources.lake import InputTables


def item_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 time in status for each order line status transition."""
    inputs = InputTables(spark, data_dir)
    feed_df = inputs["order_item_change"]
    key = "order_item_id"
    status_lookup_df = inputs["order_item_status_lookup"]
    hot_keys = find_hot_keys(feed_df, key)
    events_df = (
        feed_df.filter(col("op") != DELETE)
        .select(key, *CHANGE_SORT_COLUMNS, "status")
        .join(status_lookup_df.toDF("status", "label"), "status", "left_semi")
    )
    status_changes_df = filter_state_changes(
        events_df, key, CHANGE_SORT_COLUMNS, hot_keys, ["status"]
    )
    lead_columns = {"to_status": following("status"), "end": following("changed_at")}
    transitions_df = with_window_columns_by_id(
        status_changes_df, key, CHANGE_SORT_COLUMNS, hot_keys, **lead_columns
    ).select(
        col("status").alias("from_status"),
        "to_status",
        (micros_between("changed_at", "end") / MICROS_PER_SECOND).alias("seconds"),
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    return (
        exact_quantiles(
            transitions_df, ["from_status", "to_status"], "seconds", quantiles
        )
        .join(status_lookup_df.toDF("from_status", "from_label"), "from_status")
        .join(status_lookup_df.toDF("to_status", "to_label"), "to_status")
        .select(
            "from_status",
            "to_status",
            "from_label",
            "to_label",
            col("count").alias("move_count"),
            col("mean").alias("mean_seconds"),
            *quantiles,
        )
    )


def shipped_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that first shipped while their order was canceled.

    Shipments and order changes are unioned into one timeline per order to look up the order state
    as of each shipment. If the feed has no earlier state, fall back to the status in the export.
    """
    inputs = InputTables(spark, data_dir)
    line_feed_df = inputs["order_item_change"]
    order_feed_df = inputs["order_change"]
    is_not_deleted = col("op") != DELETE
    status = code("status")
    shipped_df = line_feed_df.filter(is_not_deleted & (status == LINE_SHIPPED))
    first_shipments_df = top_n_per_group(
        shipped_df, ["order_item_id"], CHANGE_SORT_COLUMNS, 1
    )
    is_canceled = is_not_deleted & status.eqNullSafe(ORDER_CANCELED)
    state = struct(is_canceled.alias("canceled"), col("changed_at").alias("since"))
    timeline_df = union_all(
        [
            order_feed_df.select(
                "order_id", *CHANGE_SORT_COLUMNS, state.alias("state")
            ).distinct(),
            first_shipments_df.select(
                "order_id", *CHANGE_SORT_COLUMNS, "order_item_id", "product_id"
            ),
        ]
    ).dropna(subset="order_id")
    hot_keys = find_hot_keys(union_all([order_feed_df, line_feed_df]), "order_id")
    is_shipment = col("order_item_id").isNotNull()
    sort_columns = ["changed_at", is_shipment, "change_id"]
    as_of_df = with_window_columns_by_id(
        timeline_df, "order_id", sort_columns, hot_keys, then=last_before("state")
    )
    canceled_orders_df = inputs["order"].filter(status == ORDER_CANCELED)
    return (
        with_membership_flag(
            as_of_df.filter(is_shipment),
            canceled_orders_df,
            "order_id",
            "canceled_in_export",
        )
        .filter(coalesce("then.canceled", "canceled_in_export"))
        .select(
            "order_item_id",
            "order_id",
            "product_id",
            col("changed_at").alias("shipped_at"),
            col("then.since").alias("state_at"),
        )
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays, duplicates and out-of-order arrivals in both CDC feeds by change date."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        summarize_feed_lateness(inputs[f"{table}_change"], columns[0]).select(
            lit(f"{table}_change").alias("feed"), "*"
        )
        for table, columns in CDC_TABLE_COLUMNS.items()
    )


def summarize_feed_lateness(
    feed_df: DataFrame, key: str, late_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count a feed's total, duplicate, late and out-of-order changes per day."""
    changes_df = feed_df.groupBy(key, *CHANGE_SORT_COLUMNS, "received_at").count()
    # Break ties on changed_at by descending received_at so they never count as out of order.
    latest_first = [desc("changed_at"), desc("received_at"), "change_id"]
    windowed_df = with_window_columns_by_id(
        changes_df,
        key,
        latest_first,
        find_hot_keys(feed_df, key),
        rival=min_before("received_at"),
    )
    delay_seconds = micros_between("changed_at", "received_at") / MICROS_PER_SECOND
    return windowed_df.groupBy(utc_date("changed_at").alias("change_day")).agg(
        count("*").alias("change_count"),
        F.sum(col("count") - 1).alias("repeat_count"),
        count_if(delay_seconds > late_seconds).alias("late_count"),
        count_if(col("rival") < col("received_at")).alias("overtaken_count"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
