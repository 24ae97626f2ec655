"""Incrementally restate the stored gold reports from the rows a batch removes and adds.

The gold build stores additive metrics alongside its reports. A restatement subtracts the metrics of
the removed rows and adds those of the new rows, so it reads no other orders or lines. Counts and
cents stay exact. Sums of doubles may accumulate floating-point error until the next daily run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnull, lit, struct, when, zeroifnull

from tillhouse.changes.merge import Delta, prepare_merge
from tillhouse.operators.joins import union_all
from tillhouse.operators.screening import split_by_bloom_filter
from tillhouse.plans import gold
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.lake import GOLD, SOURCES, STATE, InputTables, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.staging import PendingWrite

_QUANTITY_TOLERANCE = 1e-6


class Restatement(NamedTuple):
    """The rows whose metrics changed, and the pending writes that update the stored tables."""

    moved: DataFrame
    writes: list[PendingWrite]


def gold_daily_restatement(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Restate the stored daily reports from the order feed, and return the days that changed."""
    inputs = InputTables(spark, data_dir)
    return restate_daily_reports(
        inputs.lake(lake_root, needs=["order"]), inputs["order_change"]
    )


def restate_daily_reports(lake: Lake, changes: DataFrame) -> DataFrame:
    """Merge changes into the bronze orders, and restate the affected days in the daily reports.

    Returns the old and new metrics for days whose order count or total cents changed. If another
    job has written to the bronze orders since the reports were built, they are refreshed first.
    """
    gold.refresh_daily_reports_if_stale(lake)
    order_merge = prepare_merge(lake, "order", changes)
    restatement = prepare_daily_restatement(lake, order_merge)
    lake.apply(order_merge.writes + restatement.writes)
    return restatement.moved


def prepare_daily_restatement(lake: Lake, order_delta: Delta) -> Restatement:
    """Compute the restatement of both daily reports from a delta of the bronze orders."""
    old_metrics = lake.read(STATE, gold.DAILY_FIGURES)
    removed = gold.compute_daily_metrics(order_delta.removed)
    added = gold.compute_daily_metrics(order_delta.added)
    new_metrics = _apply_aggregate_delta(
        old_metrics, removed, added, ["order_date"], gold.DAILY_MEASURES
    )
    aligned_df = materialize(
        _align_old_and_new(old_metrics, new_metrics, ["order_date"])
    )
    changed_days = aligned_df.select(
        "order_date",
        *[
            zeroifnull(f"{side}.order_count").alias(f"{side}_count")
            for side in ("old", "new")
        ],
        *[
            zeroifnull(f"{side}.amount_cents").alias(f"{side}_cents")
            for side in ("old", "new")
        ],
    ).filter("old_count != new_count OR old_cents != new_cents")
    restated_metrics = aligned_df.filter("new IS NOT NULL").select("new.*")
    return Restatement(
        changed_days,
        gold.prepare_daily_writes(lake, restated_metrics, order_delta.stamp),
    )


def prepare_product_restatement(
    lake: Lake, line_delta: Delta, run_date: date | None
) -> Restatement:
    """Compute the restatement of both product reports from a delta of the silver lines.

    A product's totals are re-aggregated only for the weeks that the delta may affect.
    """
    product_weeks = line_delta.removed.union(line_delta.added).select(
        "product_id", "order_week"
    )
    product_weeks = materialize(product_weeks.distinct())

    metrics_table = KeyedTable(
        lake.sliced_table(STATE, gold.PRODUCT_FIGURES), "product_id"
    )
    partitions = metrics_table.slices_for(product_weeks)
    candidate_metrics, unaffected_metrics = split_by_bloom_filter(
        metrics_table.read(partitions), product_weeks
    )
    removed = gold.compute_product_metrics(line_delta.removed)
    added = gold.compute_product_metrics(line_delta.added)
    new_metrics = materialize(
        _apply_aggregate_delta(
            candidate_metrics, removed, added, gold.PRODUCT_KEYS, gold.PRODUCT_MEASURES
        )
    )

    old_weekly, old_top = (lake.read(GOLD, name) for name in gold.PRODUCT_REPORTS)
    candidate_weekly, unaffected_weekly = split_by_bloom_filter(
        old_weekly, product_weeks
    )
    by_year = lake.table(GOLD, gold.TOP_PRODUCTS).notes()["by_year"]
    all_metrics = split_by_bloom_filter(
        metrics_table.table.read(), product_weeks
    ).clear.unionByName(new_metrics)
    new_weekly = gold.weekly_report_from_metrics(new_metrics)
    new_top = materialize(
        gold.top_products_from_metrics(all_metrics, run_date, by_year)
    )
    diffs = [
        _diff_product_totals(gold.PRODUCT_WEEKLY, candidate_weekly, new_weekly),
        _diff_product_totals(gold.TOP_PRODUCTS, old_top, new_top),
    ]
    full_weekly = unaffected_weekly.unionByName(new_weekly)
    writes = [
        metrics_table.rewriting(
            partitions, new_metrics, {SOURCES: [line_delta.stamp]}, unaffected_metrics
        ),
        *gold.prepare_product_writes(
            lake, full_weekly, new_top, line_delta.stamp, run_date, by_year
        ),
    ]
    return Restatement(materialize(union_all(diffs)), writes)


def _apply_aggregate_delta(
    existing: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str | None],
) -> DataFrame:
    """Return `existing - removed + added`, dropping groups whose first measure falls to zero.

    `measures` maps each measure to the column that counts its input values, if any. A measure is
    null when that count is zero.
    """
    negated = removed.withColumns({name: -col(name) for name in measures})
    agg_exprs = [
        (when(F.sum(count_col) > 0, F.sum(name)) if count_col else F.sum(name)).alias(
            name
        )
        for name, count_col in measures.items()
    ]
    aggregated_df = union_all([existing, negated, added]).groupBy(*keys).agg(*agg_exprs)
    return aggregated_df.filter(col(next(iter(measures))) > 0)


def _align_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match rows on null-safe keys, returning `old` and `new` structs that are null if absent."""
    sides = {"old": old, "new": new}
    unioned_df = union_all(
        df.select(*keys, struct("*").alias(side)) for side, df in sides.items()
    )
    return unioned_df.groupBy(*keys).agg(
        *[first(name, True).alias(name) for name in sides]
    )


def _diff_product_totals(report_name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    keys = old.drop("total_quantity").columns
    old_qty = col("old.total_quantity")
    new_qty = col("new.total_quantity")
    is_changed = (old_qty.isNull() != new_qty.isNull()) | (
        F.abs(new_qty - old_qty) > _QUANTITY_TOLERANCE
    )
    change_kind = when(isnull("old"), "added").when(isnull("new"), "removed")
    return (
        _align_old_and_new(old, new, keys)
        .select(
            lit(report_name),
            *keys,
            change_kind.when(is_changed, "changed"),
            old_qty,
            new_qty,
        )
        .toDF("report", *keys, "change_kind", "old_quantity", "new_quantity")
        .dropna(subset="change_kind")
    )
