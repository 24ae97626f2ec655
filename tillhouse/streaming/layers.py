"""Streaming updates to the bronze, silver and gold tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.changes.incremental import append_order_lines
from tillhouse.changes.merge import merge_changes
from tillhouse.functions.dates import today
from tillhouse.functions.readings import cents, instant
from tillhouse.operators.joins import skew_join
from tillhouse.orders import is_live
from tillhouse.plans.gold import compute_daily_metrics
from tillhouse.plans.silver import SILVER_LINES
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.sources.csv_lines import parse_lines
from tillhouse.sources.files import Files
from tillhouse.sources.lake import BRONZE, GOLD, SILVER, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import rebalance_for_write
from tillhouse.streaming.runner import append_batch_once, read_arrivals, start_job

ARRIVED_ORDERS = "arrived_order"
LIVE_DAILY_ORDERS = "daily_order_live"

# Matches the scheme and authority of a URI.
_URI_PREFIX_PATTERN = r"^[^/]*:(//[^/]*)?"


def read_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from incoming text files, along with their file name and block offset.

    `file_name` is relative to `folder`, so same-named files from different shops remain distinct.
    """
    base_path = re.sub(
        _URI_PREFIX_PATTERN, "", Files(spark, folder).qualified(str(folder))
    ).rstrip("/")
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    file_name = substr(
        regexp_replace(file_path, _URI_PREFIX_PATTERN, ""), lit(len(base_path) + 2)
    ).alias("file_name")
    lines = read_arrivals(spark, folder, "line_text string", "text", files_per_batch)
    return lines.select("line_text", file_name, "_metadata.file_block_start")


def ingest_order_files(
    lines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append orders from incoming CSV files to a bronze table, parsing each file with its own header.

    `lines` is a stream from `read_text_files`. The table is partitioned by load date, so that
    past days can be compacted.
    """
    table = lake.sliced_table(BRONZE, ARRIVED_ORDERS)
    if not table.exists():
        columns = [lit("").alias(name) for name in (*ORDER_COLUMNS, "file_name")]
        table.replace(_partition_by_load_date(lake.spark.range(0).select(columns)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_once(
            table,
            batch_id,
            lambda metadata: table.append(
                _partition_by_load_date(_parse_files(batch_df)), metadata
            ),
        )

    return start_job(lines, lake, ARRIVED_ORDERS, process_batch, every)


def summarize_loaded_files(lake: Lake) -> DataFrame:
    """Return row counts, total amount and latest order time for each ingested file."""
    return (
        lake.read(BRONZE, ARRIVED_ORDERS)
        .groupBy("file_name")
        .agg(
            count("*").alias("row_count"),
            count_if(is_live()).alias("live_count"),
            F.sum(cents("order_amount")).alias("amount_cents"),
            F.max(instant("order_date")).alias("latest_order_at"),
        )
    )


def mirror_changes(
    changes: DataFrame, lake: Lake, table: str, every: str | None = None
) -> StreamingQuery:
    """Merge a CDC stream into the bronze `order` or `order_item` table to replicate its source."""
    return start_job(
        changes,
        lake,
        f"{table}_mirror",
        lambda batch_df, _: merge_changes(lake, table, batch_df),
        every,
    )


def append_silver_lines(
    lines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Enrich streamed order lines from the stored tables, and append them to bronze and silver."""
    table = lake.sliced_table(SILVER, SILVER_LINES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_once(
            table,
            batch_id,
            lambda metadata: append_order_lines(lake, materialize(batch_df), metadata),
        )

    return start_job(lines, lake, SILVER_LINES, process_batch, every)


def track_daily_orders(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily count and total of live orders. Streaming state is one row per day."""
    daily_metrics = compute_daily_metrics(orders).select(
        "order_date", "order_count", "order_total"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lake.store(GOLD, LIVE_DAILY_ORDERS, batch_df)

    return start_job(
        daily_metrics, lake, LIVE_DAILY_ORDERS, process_batch, every, "complete"
    )


def _partition_by_load_date(df: DataFrame) -> DataFrame:
    return rebalance_for_write(df, lit(today()))


def _parse_files(batch_df: DataFrame) -> DataFrame:
    """Parse complete CSV files from their lines. The header is the first line of a file's first block."""
    lines = materialize(batch_df.withColumn("position", monotonically_increasing_id()))
    header_positions = materialize(
        lines.filter(col("file_block_start") == 0)
        .groupBy("file_name")
        .agg(F.min("position").alias("header_position"))
    )
    tagged_lines = skew_join(lines, header_positions, "file_name").select(
        "file_name",
        when(col("position") == col("header_position"), 1)
        .otherwise(2)
        .alias("line_no"),
        "line_text",
    )
    return parse_lines(tagged_lines, ORDER_COLUMNS).select(*ORDER_COLUMNS, "file_name")
