"""Exact set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import sum_before, with_window_columns_by_id
from tillhouse.operators.skew import find_hot_keys
from tillhouse.sources.scratch import materialize

_BITMAP_WORDS = 8
_EPSILON = 1e-9


def find_similar_sets(
    members_df: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return `set_a < set_b`, `shared` and Jaccard `similarity` for pairs that meet `threshold`.

    `members_df` holds distinct, non-null `set_id` and `element` pairs, and is read more than once.
    """
    signatures_df = materialize(
        _build_set_signatures(members_df).filter(col("size") >= min_size)
    )
    candidates_df = find_prefix_candidates(
        members_df, signatures_df, threshold
    ).distinct()
    for side in ("small", "large"):
        side_signatures_df = signatures_df.toDF(side, f"{side}_size", f"{side}_bits")
        candidates_df = skew_join(candidates_df, side_signatures_df, side)

    # The Hamming distance between two bitmaps is a lower bound on the sets' symmetric difference.
    hamming_distance = expr(
        " + ".join(
            f"bit_count(small_bits[{n}] ^ large_bits[{n}])"
            for n in range(_BITMAP_WORDS)
        )
    )
    total_size = col("small_size") + col("large_size")
    max_overlap = least("small_size", floor((total_size - hamming_distance) / 2))
    pruned_df = candidates_df.filter(
        max_overlap / (total_size - max_overlap) >= threshold
    )

    # Expand only the smaller set, then look up its elements in the larger one.
    probes_df = skew_join(
        pruned_df.withColumn("set_id", col("small")), members_df, "set_id"
    )
    overlap = count("*")
    return (
        skew_join(
            probes_df.withColumn("set_id", col("large")),
            members_df,
            ["set_id", "element"],
        )
        .groupBy(least("small", "large"), greatest("small", "large"))
        .agg(overlap, overlap / (F.max(total_size) - overlap))
        .toDF("set_a", "set_b", "shared", "similarity")
        .filter(col("similarity") >= threshold)
    )


def find_prefix_candidates(
    members_df: DataFrame, signatures_df: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate (`small`, `large`) set pairs that pass the prefix and positional filters.

    Each set's elements are sorted by ascending frequency. An element found in nearly every set,
    such as a marketplace account among buyers, sorts last, where too few elements remain for a
    pair to reach the threshold.
    """
    frequencies_df = members_df.groupBy("element").agg(count("*").alias("uses"))
    with_size_df = skew_join(
        members_df, signatures_df.select("set_id", "size"), "set_id"
    )
    with_frequency_df = skew_join(with_size_df, frequencies_df, "element")
    hot_keys = find_hot_keys(members_df, "set_id")
    ranked_df = with_window_columns_by_id(
        with_frequency_df,
        "set_id",
        ["uses", "element"],
        hot_keys,
        ahead=sum_before(lit(1)),
    )
    size, remaining = col("size"), col("left")
    prefixes_df = materialize(
        ranked_df.withColumn("left", size - zeroifnull("ahead"))
        .filter((col("uses") > 1) & (remaining >= threshold * size - _EPSILON))
        .select("element", "set_id", size, remaining)
    )

    def min_overlap(total_size: Column) -> Column:
        return threshold / (1 + threshold) * total_size - _EPSILON

    small_prefixes_df = prefixes_df.filter(remaining >= min_overlap(2 * size)).toDF(
        "element", "small", "a", "a_left"
    )
    return (
        skew_join(
            small_prefixes_df,
            prefixes_df.toDF("element", "large", "b", "b_left"),
            "element",
        )
        .filter("a < b OR a = b AND small < large")
        .filter(least("a_left", "b_left") >= min_overlap(col("a") + col("b")))
        .select("small", "large")
    )


def _build_set_signatures(members_df: DataFrame) -> DataFrame:
    """Return each set's `size` and a `bitmap` of its hashed elements."""
    word_exprs = [
        f"bit_or(if(pmod(shiftright(fingerprint, 6), {_BITMAP_WORDS}) = {word_index}, bit, 0L))"
        for word_index in range(_BITMAP_WORDS)
    ]
    return (
        members_df.withColumn("fingerprint", xxhash64("element"))
        .withColumn("bit", expr("shiftleft(1L, int(fingerprint & 63))"))
        .groupBy("set_id")
        .agg(
            count("*").alias("size"),
            expr(f"array({', '.join(word_exprs)})").alias("bitmap"),
        )
    )
