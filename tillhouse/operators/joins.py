"""Skew-resistant joins for data where one key holds a large share of the rows.

None of them uses a broadcast hint: Spark broadcasts a side only if its estimated size is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.functions.text import quoted
from tillhouse.operators.skew import can_broadcast, null_safe_isin, find_fanout_keys
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_ROUTE, _SALT = "_route", "_salt"
# Salt values per shuffle partition. Using several keeps hash partitioning balanced.
_CELLS = 16


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns, in a plan where adaptive query execution can split a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning, so `lines.join(orders.groupBy(key).agg(...), key)` is
    never split. Adding a dummy join key derived from the real keys forces dedicated shuffles. The
    dummy key is always zero and sorts last, so it compresses well and keeps similar rows together.

    The left side's columns come first, in their original order.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dummy_key = F.hash(*keys) % 1
    joined = left.withColumn(_ROUTE, dummy_key).join(
        right.withColumn(_ROUTE, dummy_key), [*keys, _ROUTE], how
    )
    left_cols = left.columns
    right_cols = [
        name for name in joined.columns if name not in left_cols and name != _ROUTE
    ]
    return joined.selectExpr(*[quoted(name) for name in left_cols + right_cols])


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    sampled: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Left-join to a table whose key should be unique but may have any number of duplicates.

    Spark can split only the left side of a left join, and only based on input size. A duplicate
    key with excessive fan-out is guaranteed to match, so it goes through a salted inner join
    instead. Duplicates are detected in `right`, or in `sampled` if given, which should have the
    same keys and be cheaper to read.

    Set `hashed` to use a shuffle hash join when `right` is much smaller than `left`. Each task
    holds its partition of `right` in memory and streams `left` unsorted, so a hot key in `left`
    needs no extra memory.
    """
    fanout_keys = find_fanout_keys(left, right if sampled is None else sampled, key)
    lookup = (
        right.hint("shuffle_hash") if hashed and not can_broadcast(right) else right
    )
    if not fanout_keys:
        return skew_join(left, lookup, key, "left")
    is_hot = null_safe_isin(key, fanout_keys)
    unsalted = skew_join(left.filter(~is_hot), lookup.filter(~is_hot), key, "left")
    return unsalted.unionByName(
        salted_join(left.filter(is_hot), right.filter(is_hot), key)
    )


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join by salting `right` across all partitions and replicating `left` per matching salt.

    Salts are assigned round-robin, which also spreads identical rows. The salted rows are
    materialized so that their salts stay the same if a task is retried.
    """
    num_partitions = get_shuffle_partitions(right.sparkSession)
    row_index = monotonically_increasing_id() + spark_partition_id()
    salted = materialize(
        right.sortWithinPartitions(key).withColumn(
            _SALT, row_index % (_CELLS * num_partitions)
        )
    )
    replicated = skew_join(left, salted.select(key, _SALT).distinct(), key)
    left_df, right_df = (
        df.repartition(num_partitions, key, _SALT) for df in (replicated, salted)
    )
    return left_df.join(right_df.hint("merge"), [key, _SALT]).drop(_SALT)


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is in `lookup`. Either side may have a hot key."""
    return skew_join(df, lookup.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is null or not in `lookup`. Either side may have a hot key."""
    return skew_join(df, lookup.select(key).distinct(), key, "left_anti")


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Flag whether each row's key is in `lookup`. Duplicate lookup keys cause no fan-out."""
    lookup_keys = lookup.select(key).distinct().withColumn(flag_col, lit(True))
    return skew_join(df, lookup_keys, key, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
