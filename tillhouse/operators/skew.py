"""Data skew detection: find hot keys that have too many rows for a single task."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from tillhouse.session import HOT_KEY_ROWS_CONF

_SAMPLED_ROWS_AT_LIMIT = 100
_MAX_HOT_KEYS = 1_000
_BYTES_PER_ROW = 32
# Require 3 hits in a 10% sample: a key with 100 rows is rarely missed; one with 2 never qualifies.
_REPEAT_SAMPLE, _REPEAT_HITS = 0.1, 3


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """List the non-null keys with more rows than `spark.tillhouse.crowdedKeyRows`, roughly.

    The counts come from a sample of the key column. The list only chooses which of two exact plans
    a row takes, so results never depend on it. A key that misses a full list holds less than a
    thousandth of the rows. A table that one task could take whole is not sampled at all.
    """
    threshold = get_hot_key_threshold(df)
    if estimate_size_bytes(df) < threshold * _BYTES_PER_ROW:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
    return list(_count_frequent_keys(df, key, fraction, threshold * fraction))


def find_fanout_keys(left_df: DataFrame, right_df: DataFrame, key: str) -> list[Any]:
    """Return keys duplicated in `right_df` whose estimated join output exceeds the skew threshold.

    Like `find_hot_keys`, this only affects the plan. `left_df` is read only if duplicate keys are
    found. A key missing from `left_df` counts as one row there, since a task still receives it.
    """
    threshold = get_hot_key_threshold(right_df)
    fraction = min(1.0, max(_REPEAT_SAMPLE, _SAMPLED_ROWS_AT_LIMIT / threshold))
    right_counts = _count_frequent_keys(right_df, key, fraction, _REPEAT_HITS - 1)
    if not right_counts:
        return []
    left_counts = dict(
        left_df.filter(null_safe_isin(key, list(right_counts)))
        .groupBy(key)
        .count()
        .collect()
    )
    return [
        k
        for k, count in right_counts.items()
        if count * left_counts.get(k, 1) > threshold * fraction
    ]


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without scanning the data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def null_safe_isin(key: str, values: list[Any]) -> Column:
    """Return an `isin` predicate that evaluates to false rather than null for a null key."""
    return col(key).isNotNull() & col(key).isin(values)


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def _count_frequent_keys(
    df: DataFrame, key: str, fraction: float, threshold: float
) -> dict[Any, int]:
    """Return sampled row counts for the keys with more than `threshold` rows in the sample."""
    counts_df = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    frequent_df = counts_df.filter(col("count") > threshold).orderBy(desc("count"))
    return dict(frequent_df.take(_MAX_HOT_KEYS))
