"""Co-occurrence counts for items in groups, such as products in baskets.

Enumerating every group's pairs would be quadratic in the size of the largest group. Group sizes
are therefore computed first, and only groups of at most a few hundred items are paired directly,
at a cost linear in their row count. Larger groups are still counted exactly:

* A frequent pair shares `min_count` groups, so it must co-occur outside the `min_count - 1` largest
  groups of either item (prefix filtering). Each item *defers* those groups, listing them in
  `spares`. Two items are not paired in a group that both defer; those co-occurrences are added
  afterwards by intersecting the two short lists. A very large group is deferred by all its items,
  and so generates no pairs.
* The remainder of each large group is split into chunks, and pairs of chunks are distributed
  across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.operators.screening import split_by_bloom_filter
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

ITEMS_PER_CHUNK = 512


def group_sizes(group_items: DataFrame) -> DataFrame:
    return group_items.groupBy("group").agg(count("*").alias("size"))


def frequent_pairs(
    group_items: DataFrame,
    min_count: int,
    chunk_size: int = ITEMS_PER_CHUNK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return `item_a < item_b` and `pair_count` for pairs found in at least `min_count` groups.

    `group_items` holds distinct, non-null `group` and `item` pairs, and is read more than once.
    Pass an already materialized `group_sizes` result as `sizes` to save a shuffle.
    """
    sizes = group_sizes(group_items) if sizes is None else sizes
    large_groups = _find_large_groups(sizes, chunk_size)
    return _count_cooccurrences(
        _generate_cooccurrences(group_items, large_groups, min_count, chunk_size),
        min_count,
    )


def frequent_itemsets(
    group_items: DataFrame,
    min_count: int,
    min_size: int = 2,
    chunk_size: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Return sorted `items` and `group_count` for itemsets found in at least `min_count` groups.

    Itemsets grow level by level, as in Zaki's Eclat: two frequent itemsets that differ only in
    their last item and occur in the same group form an occurrence of their union. Each level is
    therefore a frequent pair search over the occurrences from the previous level.
    """
    occurrences = group_items.select(
        struct(col("group").alias("origin")).alias("group"), array("item").alias("item")
    )
    itemset = array_append("item_a", element_at("item_b", -1))
    results = []
    large_groups = _find_large_groups(group_sizes(occurrences), chunk_size)
    while True:
        if large_groups is None:
            cooccurrences = _pair_materialized_groups(occurrences)
        else:
            cooccurrences = _generate_cooccurrences(
                occurrences, large_groups, min_count, chunk_size
            )
        pairs = materialize(_count_cooccurrences(cooccurrences, min_count))
        results.append(
            pairs.select(itemset.alias("items"), col("pair_count").alias("group_count"))
        )
        if pairs.isEmpty():
            return union_all(results).filter(size("items") >= min_size)
        common_groups = concat(array("group"), col("both_spare"))
        candidates = split_by_bloom_filter(
            cooccurrences, pairs.select("item_a", "item_b")
        ).possible
        occurrences = (
            skew_join(candidates, pairs, ["item_a", "item_b"], "left_semi")
            .withColumn("group", explode(common_groups))
            .select(
                struct("group.origin", "item_a").alias("group"), itemset.alias("item")
            )
        )
        # Only deferred groups produce duplicates, and groups never grow between levels.
        if large_groups is not None:
            occurrences = materialize(occurrences.distinct())
            large_groups = _find_large_groups(group_sizes(occurrences), chunk_size)


def _count_cooccurrences(cooccurrences: DataFrame, min_count: int) -> DataFrame:
    pair_count = count("*") + F.max(size("both_spare"))
    counts = cooccurrences.groupBy("item_a", "item_b").agg(
        pair_count.alias("pair_count")
    )
    return counts.filter(col("pair_count") >= min_count)


def _find_large_groups(sizes: DataFrame, chunk_size: int) -> DataFrame | None:
    large_groups = materialize(sizes.filter(col("size") > chunk_size))
    return None if large_groups.isEmpty() else large_groups


def _empty_group_array(group_items: DataFrame) -> Column:
    return array().cast(f"array<{group_items.schema['group'].dataType.simpleString()}>")


def _pair_materialized_groups(group_items: DataFrame) -> DataFrame:
    """Pair items from one materialized row per small group, so each re-read is only a scan."""
    item_lists = group_items.groupBy("group").agg(
        sort_array(collect_list("item")).alias("items")
    )
    following_items = F.slice("items", col("place") + 2, size("items"))
    return (
        materialize(item_lists.filter(size("items") > 1))
        .select("*", posexplode("items").alias("place", "item_a"))
        .select("group", "item_a", explode(following_items).alias("item_b"))
        .withColumn("both_spare", _empty_group_array(group_items))
    )


def _generate_cooccurrences(
    group_items: DataFrame,
    large_groups: DataFrame | None,
    min_count: int,
    chunk_size: int,
) -> DataFrame:
    """Return `group`, `item_a`, `item_b` and `both_spare`.

    `both_spare` lists the groups that both items defer, for which the pair has no row.
    """
    empty_array = _empty_group_array(group_items)
    if large_groups is None:
        return _pair_small_groups(group_items.withColumn("spares", empty_array))

    with_sizes = skew_join(group_items, large_groups, "group", "left")
    is_large = col("size").isNotNull()
    deferred_groups = materialize(
        top_n_per_group(
            with_sizes.filter(is_large),
            ["item"],
            [desc("size"), "group"],
            min_count - 1,
        )
        .groupBy("item")
        .agg(collect_list("group").alias("spares"))
    )
    entries = skew_join(with_sizes, deferred_groups, "item", "left").withColumn(
        "spares", coalesce("spares", empty_array)
    )
    return _pair_small_groups(entries.filter(~is_large)).unionByName(
        _pair_large_groups(entries.filter(is_large), chunk_size)
    )


def _pair_small_groups(entries: DataFrame) -> DataFrame:
    partitioned = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "group"
    )
    left = partitioned.selectExpr("group", "item AS item_1", "spares AS spares_1")
    right = partitioned.selectExpr("group", "item AS item_2", "spares AS spares_2")
    return _to_cooccurrences(
        left.join(right.hint("merge"), "group").filter("item_1 < item_2")
    )


def _pair_large_groups(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Pair each non-deferred chunk with itself, later chunks and the deferred chunks."""
    chunk_key = struct(
        array_contains("spares", col("group")).alias("spared"),
        pmod(xxhash64("item"), ceil(col("size") / chunk_size)).alias("number"),
    )
    chunks = materialize(
        entries.groupBy("group", chunk_key.alias("chunk")).agg(
            collect_list(struct("item", "spares")).alias("entries")
        )
    )
    other_chunks = chunks.toDF("group", "other_chunk", "other_entries")
    return _to_cooccurrences(
        skew_join(chunks.filter(~col("chunk.spared")), other_chunks, "group")
        .filter("chunk <= other_chunk")
        .repartition(
            get_shuffle_partitions(entries.sparkSession),
            "group",
            "chunk",
            "other_chunk",
        )
        .select("*", inline("entries").alias("item_1", "spares_1"))
        .select("*", inline("other_entries").alias("item_2", "spares_2"))
        .filter("chunk < other_chunk OR item_1 < item_2")
    )


def _to_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "group",
        least("item_1", "item_2").alias("item_a"),
        greatest("item_1", "item_2").alias("item_b"),
        array_intersect("spares_1", "spares_2").alias("both_spare"),
    )
