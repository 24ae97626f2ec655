"""Incrementally update bronze, silver, gold and the warehouse between daily runs.

Each batch is first computed against the stored tables, reading only the affected partitions. All
layers are then staged and committed together, so an interrupted batch leaves them consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tillhouse.changes.merge import (
    CDC_TABLE_COLUMNS,
    Delta,
    PreparedMerge,
    prepare_merge,
)
from tillhouse.changes.restatement import (
    prepare_daily_restatement,
    prepare_product_restatement,
)
from tillhouse.functions.dates import today, utc_date
from tillhouse.operators.joins import union_all, with_membership_flag, anti_join
from tillhouse.operators.screening import split_by_bloom_filter, bloom_semi_join
from tillhouse.plans import gold, silver
from tillhouse.plans.publish import publish
from tillhouse.plans.silver import SILVER_LINES
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import VERSION_KEY
from tillhouse.sources.lake import AUDIT, GOLD, SILVER, SOURCES, InputTables, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import TableMetadata, rebalance_for_write
from tillhouse.sources.warehouse import (
    Warehouse,
    open_warehouse,
    create_scratch_warehouse,
)

RESTATED_DAYS = "restated_day"
RESTATED_PRODUCTS = "restated_product"

_ORDER, _LINE = "order_id", "order_item_id"


def apply_change_feeds(
    lake: Lake,
    order_changes: DataFrame,
    line_changes: DataFrame,
    run_date: date | None = None,
    warehouse: str | Warehouse | None = None,
) -> dict[str, DataFrame]:
    """Apply a batch of both feeds to every layer, then publish gold if a warehouse is given.

    Returns the restated days and product totals, keyed by audit table name. Both are also appended
    to those audit tables, because replaying the batch reports no changes. `run_date` defaults to
    today.
    """
    run_date = run_date or today()
    silver.refresh_silver_if_stale(lake)
    gold.refresh_daily_reports_if_stale(lake)
    gold.refresh_product_reports_if_stale(lake, run_date)

    order_merge, line_merge = _prepare_merges(lake, order_changes, line_changes)
    silver_delta = _prepare_silver_delta(lake, order_merge, line_merge)
    tasks = {
        RESTATED_DAYS: lambda: prepare_daily_restatement(lake, order_merge),
        RESTATED_PRODUCTS: lambda: prepare_product_restatement(
            lake, silver_delta, run_date
        ),
    }
    restatements = dict(
        zip(tasks, run_concurrently(lake.spark, lambda task: task(), tasks.values()))
    )
    writes = order_merge.writes + line_merge.writes + silver_delta.writes
    for name, restatement in restatements.items():
        timestamped_df = restatement.moved.withColumn(
            "restated_at", current_timestamp()
        )
        audit_df = rebalance_for_write(timestamped_df, utc_date("restated_at"))
        writes += [
            *restatement.writes,
            lake.sliced_table(AUDIT, name).addition(audit_df),
        ]
    lake.apply(writes)
    if warehouse:
        publish(lake.spark, GOLD, lake.root, warehouse)
    return {name: restatement.moved for name, restatement in restatements.items()}


def append_order_lines(
    lake: Lake, lines: DataFrame, metadata: TableMetadata = None
) -> None:
    """Append materialized order lines to bronze and silver, adding `metadata` to the silver table.

    Writing the lines to bronze ensures they survive later changes to their orders. Product reports
    that were up to date with silver are kept up to date.
    """
    bronze_write = lake.keyed_input("order_item").addition(lines)
    metadata = dict(metadata or {})
    if silver.is_silver_current(lake):
        metadata[SOURCES] = [
            silver.get_source_versions(lake)[0],
            bronze_write.notes[VERSION_KEY],
        ]
    should_restate = gold.are_product_reports_current(lake)
    silver_table = silver.open_keyed_silver(lake)
    inputs = _prune_inputs(lake, lines)
    if should_restate or not silver_table.accepts_divided_rows():
        enriched_df = materialize(silver.silver_lines(lines, inputs))
        silver_write = silver_table.addition(enriched_df, metadata)
    else:
        enriched_df = silver.build_partitioned_silver_lines(
            lines, inputs, silver_table.layout
        )
        silver_write = silver_table.table.addition(
            enriched_df, silver_table.layout.notes(metadata)
        )
    writes = [bronze_write, silver_write]
    if should_restate:
        run_date = date.fromisoformat(
            lake.table(GOLD, gold.TOP_PRODUCTS).notes()["run_date"]
        )
        writes += prepare_product_restatement(
            lake, Delta(enriched_df.limit(0), enriched_df, [silver_write]), run_date
        ).writes
    lake.apply(writes)


def silver_incremental(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Apply both change feeds to bronze and silver, and return the updated silver table."""
    inputs = InputTables(spark, data_dir)
    lake = gold.open_lake_with_silver(spark, data_dir, lake_root)
    silver.refresh_silver_if_stale(lake)
    order_merge, line_merge = _prepare_merges(
        lake, inputs["order_change"], inputs["order_item_change"]
    )
    lake.apply(
        order_merge.writes
        + line_merge.writes
        + _prepare_silver_delta(lake, order_merge, line_merge).writes
    )
    return lake.read(SILVER, SILVER_LINES)


def gold_product_restatement(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Restate the stored reports from both feeds, and return the product totals that changed."""
    inputs = InputTables(spark, data_dir)
    lake = gold.open_lake_with_silver(spark, data_dir, lake_root)
    diffs = apply_change_feeds(
        lake, inputs["order_change"], inputs["order_item_change"], run_date
    )
    return diffs[RESTATED_PRODUCTS]


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    warehouse: str | Warehouse | None = None,
    run_dates: Sequence[date] = (),
    exported_at: datetime | None = None,
) -> DataFrame:
    """Apply and publish one batch per run date, and return a warehouse snapshot after each.

    Each batch contains the unprocessed changes received before its run date, and the last batch
    contains all remaining changes. Defaults to a single batch for today. `exported_at` is the time
    at which the export in `data_dir` was taken.
    """
    inputs, run_dates = InputTables(spark, data_dir), sorted(run_dates) or [today()]
    lake = inputs.lake(lake_root, silver.SILVER_INPUTS, exported_at)
    target = open_warehouse(spark, warehouse or create_scratch_warehouse(spark))
    batch_index = sum(
        ((utc_date("received_at") >= day).cast("int") for day in run_dates[:-1]), lit(0)
    )
    snapshots = []
    for index, run_date in enumerate(run_dates):
        feeds = [
            inputs[f"{table}_change"].filter(batch_index == index)
            for table in CDC_TABLE_COLUMNS
        ]
        apply_change_feeds(lake, *feeds, run_date, target)
        reports = gold.union_reports(
            {name: target.read(f"{GOLD}.{name}") for name in gold.REPORTS}
        )
        snapshots.append(
            materialize(reports.select(lit(index + 1).alias("batch_no"), "*"))
        )
    return union_all(snapshots)


def _prepare_merges(
    lake: Lake, order_changes: DataFrame, line_changes: DataFrame
) -> list[PreparedMerge]:
    feeds = {"order": order_changes, "order_item": line_changes}
    return run_concurrently(
        lake.spark, lambda table: prepare_merge(lake, table, feeds[table]), feeds
    )


def _prepare_silver_delta(
    lake: Lake, order_merge: PreparedMerge, line_merge: PreparedMerge
) -> Delta:
    """Compute the silver delta by re-enriching changed lines and the lines of changed orders.

    Bronze lines are partitioned by line id and silver by order id, so each is used to prune the
    other's partitions: bronze gives a changed line's previous order, and silver gives a changed
    order's lines.
    """
    silver_table = silver.open_keyed_silver(lake)
    affected_order_ids = union_all(
        df.select(_ORDER)
        for df in (order_merge.ids, line_merge.removed, line_merge.added)
    )
    partitions = silver_table.slices_for(affected_order_ids)
    candidate_df, unaffected_df = split_by_bloom_filter(
        silver_table.read(partitions), order_merge.ids, line_merge.ids
    )
    flagged_df = with_membership_flag(candidate_df, order_merge.ids, _ORDER, "by_order")
    flagged_df = materialize(
        with_membership_flag(flagged_df, line_merge.ids, _LINE, "by_line")
    )
    is_stale = col("by_order") | col("by_line")
    stale_df = flagged_df.filter(is_stale).select(*silver.SILVER_COLUMNS)

    bronze_table = lake.keyed_input("order_item")
    bronze_lines = bronze_table.table.read(bronze_table.slices_for(stale_df))
    changed_order_lines = bloom_semi_join(bronze_lines, order_merge.ids, _ORDER)
    affected_lines = union_all(
        [anti_join(changed_order_lines, line_merge.ids, _LINE), line_merge.added]
    )
    affected_lines = materialize(affected_lines)
    enriched_df = materialize(
        silver.silver_lines(
            affected_lines, _prune_inputs(lake, affected_lines, order_merge)
        )
    )
    merged_df = union_all([flagged_df.filter(~is_stale), enriched_df]).select(
        *silver.SILVER_COLUMNS
    )
    write = silver_table.rewriting(
        partitions,
        merged_df,
        {SOURCES: [order_merge.stamp, line_merge.stamp]},
        kept=unaffected_df,
    )
    return Delta(stale_df, enriched_df, [write])


def _prune_inputs(
    lake: Lake, lines: DataFrame, order_merge: PreparedMerge | None = None
) -> InputTables:
    """Prune products and orders to those `lines` may reference, applying `order_merge` if given."""
    orders = lake.keyed_input("order").candidates_for(lines)
    if order_merge:
        orders = materialize(
            union_all([anti_join(orders, order_merge.ids, _ORDER), order_merge.added])
        )
    products = (
        lake.keyed_input("product").rows_for(lines).select("product_id", "product_name")
    )
    return lake.inputs(order=orders, product=materialize(products))
