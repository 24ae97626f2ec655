"""Exact quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, struct, when

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import sum_before, with_window_columns
from tillhouse.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `count`, `mean` and named quantiles of each group's non-null values.

    Quantiles are linearly interpolated. Spark's `percentile` gives the same result, but holds all
    of a group's values in one task's memory. This ranks the values in range-partitioned blocks and
    selects the two values on either side of each quantile position.
    """
    value_counts_df = materialize(
        df.dropna(subset=value_col)
        .groupBy(struct(*keys).alias("group"), value_col)
        .count()
    )
    group_sizes_df = materialize(
        value_counts_df.groupBy("group").agg(F.sum("count").alias("size"))
    )
    ranked_df = with_window_columns(
        value_counts_df, ["group"], [value_col], below=sum_before("count")
    ).fillna(0, "below")
    start_rank, count = col("below"), col("count")

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            when((start_rank <= rank) & (rank < start_rank + count), col(value_col))
        )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("size") - 1)
        lower = value_at_rank(floor(position))
        upper = value_at_rank(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        skew_join(ranked_df, group_sizes_df, "group")
        .groupBy("group", "size")
        .agg(
            (F.sum(col(value_col) * count) / col("size")).alias("mean"),
            *[
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ],
        )
        .select("group.*", col("size").alias("count"), "mean", *quantiles)
    )
