"""SCD Type 2 history of each order's status and amount, with a validity period per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from tillhouse.changes.merge import split_by_arrival_time
from tillhouse.operators.ordered import (
    following,
    filter_state_changes,
    sum_before,
    with_window_columns_by_id,
)
from tillhouse.operators.skew import find_hot_keys
from tillhouse.schema import CHANGE_SORT_COLUMNS, DELETE
from tillhouse.sources.keyed import KeyedTable, append_and_recompute
from tillhouse.sources.lake import SILVER, STATE, InputTables, Lake

ORDER_HISTORY = "order_history"
_TRACKED_COLUMNS = ("status", "order_amount")


def order_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, batches: int = 2
) -> DataFrame:
    """Initialize the history table if needed, apply the feed in batches, and return the table."""
    inputs = InputTables(spark, data_dir)
    lake = inputs.lake(lake_root)
    if not lake.table(SILVER, ORDER_HISTORY).exists():
        initialize_history(lake, inputs["order"])
    for batch in split_by_arrival_time(inputs["order_change"], batches):
        update_history(lake, batch)
    return lake.read(SILVER, ORDER_HISTORY)


def initialize_history(lake: Lake, orders: DataFrame) -> None:
    """Write one open-ended version per exported order, with a null (unknown) `valid_from`.

    Orders are deduplicated by keeping the row with the greatest status, then amount.
    """
    null_timestamp = lit(None).cast("timestamp")
    _get_history_table(lake).append(
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max(struct(*_TRACKED_COLUMNS)).alias("exported"))
        .select(
            "order_id",
            lit(1).alias("version_no"),
            "exported.*",
            null_timestamp.alias("valid_from"),
            null_timestamp.alias("valid_to"),
        )
    )


def update_history(lake: Lake, changes: DataFrame) -> None:
    """Apply a batch of changes to the history table.

    The versions of each order in the batch are recomputed from its exported version and all its
    changes so far, so late-arriving changes correct the validity periods already stored.
    """
    history = _get_history_table(lake)
    exists = col("op") != DELETE
    events = changes.select(
        "order_id",
        *CHANGE_SORT_COLUMNS,
        exists.alias("exists"),
        *[when(exists, col(name)).alias(name) for name in _TRACKED_COLUMNS],
    )
    initial_states = (
        history.rows_for(changes)
        .filter(col("valid_from").isNull())
        .select("order_id", lit(True).alias("exists"), *_TRACKED_COLUMNS)
    )
    append_and_recompute(
        log=KeyedTable(lake.sliced_table(STATE, "order_history_change"), "order_id"),
        view=history,
        events=events,
        derive=lambda all_events: _build_scd2_versions(all_events, initial_states),
    )


def _get_history_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake.sliced_table(SILVER, ORDER_HISTORY), "order_id")


def _build_scd2_versions(changes: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions. Initial states have a null timestamp, so they sort first."""
    hot_keys = find_hot_keys(changes, "order_id")
    states = changes.distinct().unionByName(initial_states, allowMissingColumns=True)
    transitions = filter_state_changes(
        states, "order_id", CHANGE_SORT_COLUMNS, hot_keys, ["exists", *_TRACKED_COLUMNS]
    )
    periods = with_window_columns_by_id(
        transitions,
        "order_id",
        CHANGE_SORT_COLUMNS,
        hot_keys,
        valid_to=following("changed_at"),
        earlier_versions=sum_before(col("exists").cast("int")),
    )
    return periods.filter("`exists`").select(
        "order_id",
        (zeroifnull("earlier_versions") + 1).cast("int").alias("version_no"),
        *_TRACKED_COLUMNS,
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
