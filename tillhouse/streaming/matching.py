"""Interval join between the streams of order line inserts and order inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, floor, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.schema import CHANGE_SORT_COLUMNS, INSERT
from tillhouse.sources.keyed import KeyedTable, append_and_recompute
from tillhouse.sources.lake import SILVER, STATE, Lake
from tillhouse.streaming.runner import start_job

LINE_MATCHES = "order_line_match"

# A line matches if it is inserted between one minute before and one hour after its order.
_EARLY_TOLERANCE_MICROS = 60 * MICROS_PER_SECOND
_LATE_TOLERANCE_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND


def match_lines_to_orders(
    order_changes: DataFrame,
    line_changes: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of line inserts, left-joined to order inserts within the time tolerance.

    An unmatched line is written immediately, and its row is replaced if the order arrives later.
    Spark's stream-stream outer join would instead delay such lines until the watermark passes, and
    drop data that arrives after it.
    """
    common_columns = ["op", "order_id", *CHANGE_SORT_COLUMNS]
    orders = order_changes.select(*common_columns, "customer_id", "currency")
    lines = line_changes.select(*common_columns, "order_item_id", "product_id")
    # A line with a null order id can never match, so key it by its own change id.
    match_key = coalesce("order_id", col("change_id").cast("string"))
    inserts = (
        union_all([orders, lines])
        .filter(col("op") == INSERT)
        .withColumn("match_key", match_key)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_and_recompute(
            log=KeyedTable(lake.sliced_table(STATE, "order_line_insert"), "match_key"),
            view=KeyedTable(lake.sliced_table(SILVER, LINE_MATCHES), "match_key"),
            events=batch_df.drop("op"),
            derive=_match_lines_to_orders,
        )

    return start_job(inserts, lake, LINE_MATCHES, process_batch, every)


def line_matches(lake: Lake) -> DataFrame:
    """Read the current matches. Unmatched lines have a null `order_change_id`."""
    return lake.read(SILVER, LINE_MATCHES).drop("match_key")


def _match_lines_to_orders(inserts: DataFrame) -> DataFrame:
    """Join on order id and time bucket, so a hot key is only compared with inserts about an hour apart."""
    inserts = inserts.distinct()
    is_line = col("order_item_id").isNotNull()
    event_micros = unix_micros("changed_at")
    bucket_micros = _EARLY_TOLERANCE_MICROS + _LATE_TOLERANCE_MICROS
    lines = inserts.filter(is_line).select(
        col("change_id").alias("line_change_id"),
        "order_item_id",
        "order_id",
        "product_id",
        "match_key",
        event_micros.alias("line_at"),
        floor(event_micros / bucket_micros).alias("slot"),
    )
    first_bucket = floor((event_micros - _EARLY_TOLERANCE_MICROS) / bucket_micros)
    orders = inserts.filter(~is_line).select(
        col("change_id").alias("order_change_id"),
        "order_id",
        "customer_id",
        "currency",
        event_micros.alias("order_at"),
        explode(array(first_bucket, first_bucket + 1)).alias("slot"),
    )
    matches = (
        skew_join(lines, orders, ["order_id", "slot"])
        .filter(
            (col("line_at") - col("order_at")).between(
                -_EARLY_TOLERANCE_MICROS, _LATE_TOLERANCE_MICROS
            )
        )
        .select("line_change_id", "order_change_id", "customer_id", "currency")
    )
    return lines.join(matches, "line_change_id", "left").select(
        "line_change_id",
        "order_change_id",
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "currency",
        "match_key",
    )
