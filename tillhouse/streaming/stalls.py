"""Alerts for order lines that remain in the same open status for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR
from tillhouse.functions.readings import code
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ordered import (
    following,
    filter_state_changes,
    with_window_columns_by_id,
)
from tillhouse.operators.skew import find_hot_keys
from tillhouse.schema import CHANGE_SORT_COLUMNS, DELETE, LINE_OPEN_CODES
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.lake import GOLD, STATE, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runner import start_job

STALLED_LINES = "stalled_line"
_LINE_KEY = "order_item_id"


def alert_stalled_lines(
    changes: DataFrame, lake: Lake, every: str | None = None, limit_hours: int = 48
) -> StreamingQuery:
    """Maintain a table of open-status intervals, ended or ongoing, that exceed `limit_hours`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_stalled_lines(lake, batch_df, limit_hours)

    return start_job(changes, lake, STALLED_LINES, process_batch, every)


def update_stalled_lines(lake: Lake, changes: DataFrame, limit_hours: int) -> None:
    """Recompute alerts for lines that changed, or that became overdue without a change.

    The clock is event time: the latest `changed_at` seen so far. A pending table holds the ongoing
    intervals that are not yet overdue, so its size is bounded by `limit_hours` of traffic. It is
    written last, so retrying a partially failed batch selects the same lines again.
    """
    change_log = KeyedTable(lake.sliced_table(STATE, "line_state_change"), _LINE_KEY)
    alerts = KeyedTable(lake.sliced_table(GOLD, STALLED_LINES), _LINE_KEY)
    pending_table = lake.sliced_table(STATE, "watched_line")

    status_code = when(col("op") != DELETE, code("status")).alias("status_code")
    events = materialize(changes.select(_LINE_KEY, *CHANGE_SORT_COLUMNS, status_code))
    change_log.append(events)
    previous_max_event_time = lit(pending_table.notes().get("now"))
    (max_event_time,) = events.agg(
        greatest(F.max(unix_micros("changed_at")), previous_max_event_time)
    ).first()
    duration_micros = coalesce(
        unix_micros("left_at"), lit(max_event_time)
    ) - unix_micros("entered_at")
    is_overdue = duration_micros > limit_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND

    pending = (
        pending_table.read()
        if pending_table.exists()
        else _get_open_status_intervals(events.limit(0), [])
    )
    affected_keys = events.select(_LINE_KEY).union(
        pending.filter(is_overdue).select(_LINE_KEY)
    )
    history = change_log.rows_for(affected_keys)
    intervals = materialize(
        _get_open_status_intervals(history, find_hot_keys(history, _LINE_KEY))
    )
    alerts.replace_keys(affected_keys, intervals.filter(is_overdue))
    still_pending = anti_join(pending, affected_keys, _LINE_KEY)
    newly_pending = intervals.filter(col("left_at").isNull() & ~is_overdue)
    pending_table.replace(
        still_pending.union(newly_pending), notes={"now": max_event_time}
    )


def _get_open_status_intervals(events: DataFrame, hot_keys: list[str]) -> DataFrame:
    transitions = filter_state_changes(
        events, _LINE_KEY, CHANGE_SORT_COLUMNS, hot_keys, ["status_code"]
    )
    return (
        with_window_columns_by_id(
            transitions,
            _LINE_KEY,
            CHANGE_SORT_COLUMNS,
            hot_keys,
            left_at=following("changed_at"),
        )
        .filter(col("status_code").isin(*LINE_OPEN_CODES))
        .select(
            _LINE_KEY,
            col("change_id").alias("start_change_id"),
            "status_code",
            col("changed_at").alias("entered_at"),
            "left_at",
        )
    )
