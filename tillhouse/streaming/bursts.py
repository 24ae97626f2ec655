"""Order burst detection: sessionize each customer's orders by inactivity gap."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import SECONDS_PER_DAY, period_number
from tillhouse.functions.readings import instant
from tillhouse.operators.joins import skew_join, semi_join
from tillhouse.operators.ordered import last_before, previous, with_window_columns_by_id
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.lake import SILVER, STATE, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table, rebalance_for_write, list_partition_values
from tillhouse.streaming.runner import start_job

ORDER_BURSTS = "order_burst"

_SESSION_GAP = "INTERVAL 30 MINUTES"
# New tables split this many days into one table partition per shuffle partition, each at least a day.
_MIN_DAYS_TO_PARTITION = 1_000
# Partition for the few sessions that cross a time partition boundary.
_SPANNING_PARTITION = "spanning"


def detect_order_bursts(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of customer sessions, in which consecutive orders are under 30 minutes apart."""
    return start_job(
        orders,
        lake,
        ORDER_BURSTS,
        lambda batch_df, _: update_bursts(lake, batch_df),
        every,
    )


def order_bursts(lake: Lake) -> DataFrame:
    """Read the current bursts, excluding stored sessions with a single order id, which may still grow."""
    return lake.read(SILVER, ORDER_BURSTS).filter(col("order_count") > 1)


def update_bursts(lake: Lake, orders: DataFrame) -> None:
    """Recompute the sessions that a batch of orders starts, extends or merges.

    The order log and the sessions are partitioned by time, and only partitions near the new orders
    are read. A session truncated by this pruning contains no new order, so it is left unchanged.
    """
    order_log = lake.sliced_table(STATE, "customer_order_time")
    table = lake.sliced_table(SILVER, ORDER_BURSTS)
    new_orders = materialize(
        orders.select(
            "customer_id", instant("order_date").alias("at"), "order_id"
        ).dropna()
    )
    default_days = math.ceil(
        _MIN_DAYS_TO_PARTITION / get_shuffle_partitions(lake.spark)
    )
    partition_days = order_log.notes().get("slice_days", default_days)
    partition_fn = partial(period_number, seconds=partition_days * SECONDS_PER_DAY)
    order_log.append(
        rebalance_for_write(new_orders, partition_fn("at")),
        {"slice_days": partition_days},
    )

    partitions = _find_affected_partitions(new_orders, table, partition_fn)
    logged_orders = order_log.read(partitions)
    customer_orders = semi_join(logged_orders, new_orders, "customer_id")
    flagged_orders = (
        customer_orders.withColumn("is_new", lit(False))
        .union(new_orders.withColumn("is_new", lit(True)))
        .groupBy(*new_orders.columns)
        .agg(bool_or("is_new").alias("is_new"))
    )
    session_orders = materialize(
        _with_session_start(flagged_orders, find_hot_keys(logged_orders, "customer_id"))
    )
    session_key = ["customer_id", "first_at"]
    sessions = materialize(
        session_orders.groupBy(*session_key)
        .agg(
            F.max("at").alias("last_at"),
            count_distinct("order_id").alias("order_count"),
            (bool_or("is_new") & (count("*") > 1)).alias("rebuilt"),
        )
        .filter("rebuilt")
        .drop("rebuilt")
    )
    if table.exists():
        superseded_keys = skew_join(
            session_orders, sessions, session_key, "left_semi"
        ).select("customer_id", "at")
        unchanged_sessions = skew_join(
            table.read(partitions),
            superseded_keys.distinct().toDF(*session_key),
            session_key,
            "left_anti",
        )
        sessions = unchanged_sessions.union(sessions)
    start_partition = partition_fn("first_at")
    partition_expr = when(
        start_partition == partition_fn("last_at"), start_partition.cast("string")
    ).otherwise(_SPANNING_PARTITION)
    table.replace_slices(partitions, rebalance_for_write(sessions, partition_expr))


def _with_session_start(df: DataFrame, hot_keys: list[str]) -> DataFrame:
    """Add `first_at`, the start time of each row's session."""
    order_by = ["at", "order_id"]
    lagged_df = with_window_columns_by_id(
        df, "customer_id", order_by, hot_keys, before=previous("at")
    )
    is_same_session = col("at") < col("before") + expr(_SESSION_GAP)
    session_start = when(~is_same_session.eqNullSafe(True), col("at"))
    filled_df = with_window_columns_by_id(
        lagged_df,
        "customer_id",
        order_by,
        hot_keys,
        earlier_start=last_before(session_start),
    )
    return filled_df.select(
        *df.columns, coalesce(session_start, "earlier_start").alias("first_at")
    )


def _find_affected_partitions(
    new_orders: DataFrame, table: Table, partition_fn: Callable[..., Column]
) -> list[str]:
    """List partitions within the session gap of a new order, plus those of stored sessions overlapping them."""
    gap = expr(_SESSION_GAP)
    partition_number = col("number")
    gap_bounds = array(partition_fn(col("at") - gap), partition_fn(col("at") + gap))
    nearby_partitions = list_partition_values(
        new_orders.select(explode(gap_bounds).alias("number")), partition_number
    )
    if not table.exists():
        return [*nearby_partitions, _SPANNING_PARTITION]
    session_partitions = sequence(partition_fn("first_at"), partition_fn("last_at"))
    overlaps_nearby = arrays_overlap(
        session_partitions, lit(nearby_partitions).cast("array<bigint>")
    )
    spanned_df = (
        table.read([_SPANNING_PARTITION])
        .filter(overlaps_nearby)
        .select(explode(session_partitions).alias("number"))
    )
    return sorted(
        {
            *nearby_partitions,
            _SPANNING_PARTITION,
            *list_partition_values(spanned_df, partition_number),
        }
    )
