"""Bloom filter pre-filtering for joins between a large table and a relatively small key set.

When the key set is too large to broadcast, a join shuffles the whole table. A Bloom filter of the
keys has a bounded size, so it can always be broadcast, and it eliminates most rows during the scan.
More keys only increase the number of false positives passed to the exact join that follows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import semi_join, anti_join

# The filter consists of 64-bit words. Each key sets a few bits within a single word.
_FILTER_WORDS, _BITS_PER_KEY = 1 << 20, 3


class BloomFilterSplit(NamedTuple):
    """`possible` holds all matches plus some false positives; `clear` holds the remaining rows."""

    possible: DataFrame
    clear: DataFrame


def split_by_bloom_filter(df: DataFrame, *wanted: DataFrame) -> BloomFilterSplit:
    """Split `df`, without shuffling it, by whether each row may match any `wanted` table.

    All columns of a `wanted` table form its join key and must have the same names as in `df`.
    Matching is null-safe, and rows with equal keys stay together. Each output reads all inputs.
    """
    joined_df, may_match = df, lit(False)
    for index, keys_df in enumerate(wanted):
        word_index, mask = _bloom_word_and_mask(keys_df.columns)
        word_col = f"_word_{index}"
        bits_col = f"_taken_{index}"
        typed_keys_df = keys_df.select(
            [col(c).try_cast(df.schema[c].dataType) for c in keys_df.columns]
        )
        bloom_df = typed_keys_df.groupBy(word_index.alias(word_col)).agg(
            bit_or(mask).alias(bits_col)
        )
        joined_df = joined_df.join(
            broadcast(bloom_df), word_index == col(word_col), "left"
        )
        may_match |= zeroifnull(bits_col).bitwiseAND(mask) == mask
    temp_cols = joined_df.columns[len(df.columns) :]
    return BloomFilterSplit(
        joined_df.filter(may_match).drop(*temp_cols),
        joined_df.filter(~may_match).drop(*temp_cols),
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like `semi_join`, but shuffle only the rows that may match. `keys_df` is read twice."""
    return semi_join(
        split_by_bloom_filter(df, keys_df.select(key).dropna()).possible, keys_df, key
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Like `anti_join`, but shuffle only rows that may match. Both inputs are read repeatedly."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, keys_df.select(key).dropna()
    )
    return unmatched_df.unionByName(anti_join(candidates_df, keys_df, key))


def _bloom_word_and_mask(keys: list[str]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash, mask = xxhash64(*keys), lit(0)
    for index in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 32 + 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    return key_hash.bitwiseAND(_FILTER_WORDS - 1), mask
