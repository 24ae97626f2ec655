"""Window functions that scale to arbitrarily large groups.

A Spark window sorts each group in a single task. `with_window_columns` instead range-partitions the
rows into evenly sized blocks, evaluates the window within each block, and propagates values between
blocks using only their first and last rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    last,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.readings import as_column
from tillhouse.operators.skew import null_safe_isin
from tillhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class OffsetValue:
    """A value from the previous row (lag, `offset` 1) or the next row (lead, `offset` -1)."""

    value: Column
    offset: int

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value, self.offset).over(window)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows; `merge` combines the results of two adjacent ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(_preceding_rows_frame(window))


def previous(value: Column | str) -> OffsetValue:
    return OffsetValue(as_column(value), 1)


def following(value: Column | str) -> OffsetValue:
    return OffsetValue(as_column(value), -1)


def sum_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def min_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, least)


def last_before(value: Column | str) -> RunningAggregate:
    """Return an aggregate for the last preceding non-null value, as used in an as-of join."""
    return RunningAggregate(
        as_column(value), lambda v: last(v, True), lambda a, b: coalesce(b, a)
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    **columns: OffsetValue | RunningAggregate,
) -> DataFrame:
    """Add window columns over a few large groups, or over all rows if `keys` is empty.

    A column is null where its window frame is empty. Rows that tie in `order` share a block.
    Each window partition holds at most one block, or the two boundary rows of every block.
    """
    is_first = col("_first")
    is_last = col("_last")
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(
        "_block", desc("_first")
    )
    running_aggs = {
        name: spec
        for name, spec in columns.items()
        if isinstance(spec, RunningAggregate)
    }

    # Keep the plan linear: a second branch could sample different range partition bounds.
    blocks_df = df.repartitionByRange(*keys, *order).withColumn(
        "_block", spark_partition_id()
    )
    windowed_df = blocks_df.withColumns(
        {
            "_first": lag(lit(1)).over(block_window).isNull(),
            "_last": lead(lit(1)).over(block_window).isNull(),
            **{name: spec.over(block_window) for name, spec in columns.items()},
        }
    ).withColumn("_lane", when(is_first | is_last, -1).otherwise(col("_block")))

    boundary_cols = {}
    for name, spec in columns.items():
        if isinstance(spec, RunningAggregate):
            block_total = when(is_last, spec.merge(col(name), spec.value))
            boundary_cols[f"_carry_{name}"] = spec.aggregate(block_total).over(
                _preceding_rows_frame(boundary_window)
            )
        else:
            is_boundary = is_first if spec.offset > 0 else is_last
            boundary_cols[name] = when(
                is_boundary, spec.over(boundary_window)
            ).otherwise(col(name))
    result_df = windowed_df.withColumns(boundary_cols)

    for name, agg in running_aggs.items():
        carry = first(f"_carry_{name}", True).over(Window.partitionBy(*keys, "_block"))
        result_df = result_df.withColumn(name, agg.merge(carry, col(name)))
    return result_df.select(*df.columns, *columns)


def with_exclusive_cumsum(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column | str, name: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows in the group, which is 0 for the first row.

    Rows are range-partitioned into blocks and materialized to fix the block boundaries. Each block
    then computes a local cumulative sum and is joined to its offset. Null keys form a normal group.
    """
    keyed_df = df.withColumns(
        {"_group": struct(lit(0), *keys), "_value": as_column(value)}
    )
    blocks_df = materialize(
        keyed_df.repartitionByRange(*keys, *order).withColumn(
            "_block", spark_partition_id()
        )
    )

    def exclusive_cumsum(window: WindowSpec) -> Column:
        return coalesce(F.sum("_value").over(_preceding_rows_frame(window)), lit(0))

    offsets_df = (
        blocks_df.groupBy("_group", "_block")
        .agg(F.sum("_value").alias("_value"))
        .select(
            "_group",
            "_block",
            exclusive_cumsum(Window.partitionBy("_group").orderBy("_block")),
        )
        .toDF("_group", "_block", "_offset")
    )
    block_cumsum = exclusive_cumsum(
        Window.partitionBy("_group", "_block").orderBy(*order)
    )
    joined_df = blocks_df.join(offsets_df, ["_group", "_block"])
    return joined_df.select(*df.columns, (col("_offset") + block_cumsum).alias(name))


def with_window_columns_by_id(
    df: DataFrame,
    key: str,
    order: SortOrder,
    hot_keys: list[Any],
    **columns: OffsetValue | RunningAggregate,
) -> DataFrame:
    """Add window columns per key, using blocks for `hot_keys` and a regular window for the rest."""
    window = Window.partitionBy(key).orderBy(*order)
    window_cols = {name: spec.over(window) for name, spec in columns.items()}
    if not hot_keys:
        return df.withColumns(window_cols)
    # Materialize first so both branches share one evaluation and upstream joins stay balanced.
    df = materialize(df)
    is_hot = null_safe_isin(key, hot_keys)
    hot_df = with_window_columns(df.filter(is_hot), [key], order, **columns)
    return df.filter(~is_hot).withColumns(window_cols).unionByName(hot_df)


def filter_state_changes(
    df: DataFrame,
    key: str,
    order: SortOrder,
    hot_keys: list[Any],
    state_cols: Sequence[str],
) -> DataFrame:
    """Keep each key's first row and every row whose `state_cols` differ from the previous row."""
    if hot_keys:
        # Deduplicate: duplicate rows are never state changes and cannot be split across blocks.
        df = df.distinct()
    current_state = struct(*state_cols)
    lagged_df = with_window_columns_by_id(
        df, key, order, hot_keys, _state_before=previous(current_state)
    )
    return lagged_df.filter(~current_state.eqNullSafe(col("_state_before"))).drop(
        "_state_before"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, count: int
) -> DataFrame:
    """Keep the first `count` rows of each group, with a 1-based row number in the `place` column.

    Spark applies the limit in each task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
