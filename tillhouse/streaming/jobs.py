"""Registry of streaming jobs and their file source readers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import (
    LINE_COLUMNS,
    ORDER_COLUMNS,
    change_feed_schema,
    string_schema,
)
from tillhouse.sources.lake import Lake
from tillhouse.streaming import bursts, layers, matching, stalls, trending
from tillhouse.streaming.runner import read_arrivals

_read_orders = partial(read_arrivals, schema=string_schema(ORDER_COLUMNS))
_read_lines = partial(read_arrivals, schema=string_schema(LINE_COLUMNS))
_read_order_changes = partial(read_arrivals, schema=change_feed_schema(ORDER_COLUMNS))
_read_line_changes = partial(read_arrivals, schema=change_feed_schema(LINE_COLUMNS))

# Maps each job name to its start function and one reader per input directory.
STREAM_JOBS = {
    "order-files": (layers.ingest_order_files, [layers.read_text_files]),
    "mirror-orders": (
        partial(layers.mirror_changes, table="order"),
        [_read_order_changes],
    ),
    "mirror-lines": (
        partial(layers.mirror_changes, table="order_item"),
        [_read_line_changes],
    ),
    "silver-lines": (layers.append_silver_lines, [_read_lines]),
    "daily-orders": (layers.track_daily_orders, [_read_orders]),
    "line-matches": (
        matching.match_lines_to_orders,
        [_read_order_changes, _read_line_changes],
    ),
    "stalled-lines": (stalls.alert_stalled_lines, [_read_line_changes]),
    "trending-products": (trending.rank_trending_products, [_read_line_changes]),
    "order-bursts": (bursts.detect_order_bursts, [_read_orders]),
}


def start_stream(
    spark: SparkSession,
    job_name: str,
    input_dirs: Sequence[str],
    lake_root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start the named job on its input directories. `order-files` reads CSV; the rest read Parquet."""
    start_query, readers = STREAM_JOBS[job_name]
    if len(input_dirs) != len(readers):
        raise ValueError(
            f"{job_name} watches {len(readers)} folder(s), not {len(input_dirs)}"
        )
    streams = [
        reader(spark, input_dir) for reader, input_dir in zip(readers, input_dirs)
    ]
    return start_query(*streams, Lake(spark, lake_root), every=every)
