"""Streaming ranking of best-selling products over sliding 24-hour windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import utc_date
from tillhouse.functions.readings import number
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.schema import CHANGE_SORT_COLUMNS, INSERT
from tillhouse.sources.lake import GOLD, STATE, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table, rebalance_for_write, list_partition_values
from tillhouse.streaming.runner import start_job

TRENDING_PRODUCTS = "trending_product"


def rank_trending_products(
    changes: DataFrame, lake: Lake, every: str | None = None, count: int = 10
) -> StreamingQuery:
    """Maintain the top `count` products by newly ordered units, in windows that slide every 6 hours."""
    return start_job(
        changes,
        lake,
        TRENDING_PRODUCTS,
        lambda batch_df, _: update_trending_products(lake, batch_df, count),
        every,
    )


def update_trending_products(lake: Lake, changes: DataFrame, count: int) -> None:
    """Recompute rankings for the windows a batch affects, using an insert log partitioned by day."""
    insert_log = lake.sliced_table(STATE, "inserted_line")
    ranking_table = lake.sliced_table(GOLD, TRENDING_PRODUCTS)
    inserts = materialize(
        changes.filter(col("op") == INSERT)
        .select(
            *CHANGE_SORT_COLUMNS, "product_id", number("quantity").alias("quantity")
        )
        .dropna()
        .distinct()
    )
    _append_deduplicated_inserts(insert_log, inserts)

    affected_windows = inserts.select(_sliding_window()).distinct()
    window_bounds = affected_windows.select(
        explode(array("window.start", "window.end")).alias("moment")
    )
    product_totals = (
        insert_log.read(list_partition_values(window_bounds, utc_date("moment")))
        .groupBy(_sliding_window(), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .select(col("window.start").alias("window_start"), "product_id", "units")
    )
    window_starts = affected_windows.select(col("window.start").alias("window_start"))
    rankings = (
        top_n_per_group(
            product_totals, ["window_start"], [desc("units"), "product_id"], count
        )
        .join(window_starts, "window_start", "left_semi")
        .select("window_start", "place", "product_id", "units")
    )
    if ranking_table.exists():
        rankings = rankings.union(
            ranking_table.read().join(window_starts, "window_start", "left_anti")
        )
    ranking_table.replace(rankings)


def _append_deduplicated_inserts(insert_log: Table, inserts: DataFrame) -> None:
    """Append inserts not yet logged. Duplicates, however late, share the original's date partition."""
    event_date = utc_date("changed_at")
    if insert_log.exists():
        duplicates = semi_join(
            insert_log.read(list_partition_values(inserts, event_date)),
            inserts,
            "change_id",
        )
        inserts = anti_join(inserts, duplicates, "change_id")
    insert_log.append(rebalance_for_write(inserts, event_date))


def _sliding_window() -> Column:
    return window("changed_at", "24 hours", "6 hours")
