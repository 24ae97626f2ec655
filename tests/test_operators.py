"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, last, lead, zeroifnull

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_df
from tillhouse.operators import ordered
from tillhouse.operators.communities import detect_communities
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_pairs, frequent_itemsets
from tillhouse.operators.joins import skew_join, skew_left_join
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.similarity import find_prefix_candidates, find_similar_sets
from tillhouse.operators.skew import find_hot_keys
from tillhouse.session import HOT_KEY_ROWS_CONF


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def many_blocks(configure):
    """Disable AQE partition coalescing so that small inputs span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def make_group_items_df(spark, groups):
    rows = [
        (str(group_id), str(item))
        for group_id, items in enumerate(groups)
        for item in items
    ]
    return make_df(spark, rows, "group string, item string")


def count_frequent_itemsets(groups, size, min_count):
    counts = Counter(
        s for items in groups for s in combinations(sorted(map(str, items)), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def make_edges_df(spark, edges):
    rows = [(str(a), str(b), w) for x, y, w in edges for a, b in ((x, y), (y, x))]
    return make_df(spark, rows, "source string, target string, weight bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = make_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, l bigint"
    )
    right = make_df(
        spark, [("a", 4), ("a", 5), ("c", 6), (None, 7)], "k string, r bigint"
    )
    assert_same_rows(skew_join(left, right, "k", how), left.join(right, "k", how))


def test_skew_left_join_with_hot_keys_matches_regular_join(spark, configure):
    configure({HOT_KEY_ROWS_CONF: 5})
    left = make_df(
        spark, [("hot", 1), ("cold", 2), ("none", 3), (None, 4)], "k string, l bigint"
    )
    right = make_df(
        spark, [("hot", 0), (None, 0)] * 20 + [("cold", 1)], "k string, r bigint"
    )
    assert find_hot_keys(right, "k") == ["hot"]
    assert_same_rows(skew_left_join(left, right, "k"), left.join(right, "k", "left"))


@pytest.mark.parametrize("count", [0, 9, 400])
@pytest.mark.parametrize("keys", [[], ["k"]])
def test_window_columns_match_native_window(spark, rng, many_blocks, keys, count):
    values = [None] * 12 + [1, -2, 5]
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), n, rng.choice(values))
        for n in range(count)
    ]
    df = make_df(spark, rows, "k string, n bigint, v bigint")
    window = Window.partitionBy(*keys).orderBy(desc("n"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        *[func("v").over(window) for func in (lag, lead)],
        *[agg.over(preceding) for agg in (F.sum("v"), F.min("v"), last("v", True))],
    )
    func_names = ("previous", "following", "sum_before", "min_before", "last_before")
    columns = {name: getattr(ordered, name)("v") for name in func_names}
    assert_same_rows(
        ordered.with_window_columns(df, keys, [desc("n")], **columns), expected
    )
    if keys:
        assert_same_rows(
            ordered.with_window_columns_by_id(df, "k", [desc("n")], ["hot"], **columns),
            expected,
        )


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_exclusive_cumsum_matches_native_window(spark, rng, many_blocks, keys):
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), n, rng.choice([None, 3]))
        for n in range(300)
    ]
    df = make_df(spark, rows, "k string, n bigint, v bigint")
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("n")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("total", zeroifnull(F.sum("v").over(preceding)))
    assert_same_rows(
        ordered.with_exclusive_cumsum(df, keys, ["n"], "v", "total"), expected
    )


def test_exact_quantiles_match_numpy(spark, rng, many_blocks):
    groups = {
        "big": [float(rng.randint(-20, 90)) for _ in range(500)],
        "one": [3.0],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"low": 0.0, "middle": 0.5, "high": 0.9, "top": 1.0}
    assert_same_rows(
        exact_quantiles(
            make_df(spark, rows, "k string, v double"), ["k"], "v", quantiles
        ),
        [
            (k, len(v), np.mean(v), *np.quantile(v, [*quantiles.values()]))
            for k, v in groups.items()
        ],
    )


@pytest.mark.parametrize("min_count, chunk_items", [(1, 4), (3, 4), (3, 100), (6, 2)])
def test_frequent_pairs_are_exact_for_any_chunk_size(
    spark, rng, min_count, chunk_items
):
    groups = [rng.sample(range(30), size) for size in [30, 25, 20, 12, 9, 1] + [3] * 40]
    assert_same_rows(
        frequent_pairs(make_group_items_df(spark, groups), min_count, chunk_items),
        [
            (*pair, count)
            for pair, count in count_frequent_itemsets(groups, 2, min_count).items()
        ],
    )


def test_frequent_pairs_counts_large_groups_without_enumerating_all_pairs(spark):
    large_groups_df = spark.range(200_000).select(
        (col("id") % 2 - 2).cast("string"), floor(col("id") / 2).cast("string")
    )
    items_df = make_group_items_df(spark, [[1, 2], [2, 3], [2, 3], [4, -1]]).union(
        large_groups_df
    )
    assert_same_rows(frequent_pairs(items_df, 3), [("1", "2", 3), ("2", "3", 4)])


@pytest.mark.parametrize("chunk_items", [3, 100])
def test_frequent_itemsets_are_exact_for_any_chunk_size(spark, rng, chunk_items):
    groups = [rng.sample(range(12), size) for size in [12, 9] + [3] * 25] + [
        [1, 2, 10, 11]
    ] * 3
    expected = {
        s: n
        for size in range(3, 13)
        for s, n in count_frequent_itemsets(groups, size, 4).items()
    }
    actual = collect_rows(
        frequent_itemsets(make_group_items_df(spark, groups), 4, 3, chunk_items)
    )
    assert max(map(len, expected)) == 4
    assert sorted((tuple(items), count) for items, count in actual) == sorted(
        expected.items()
    )


def test_similar_sets_are_exact_and_complete(spark, rng):
    pools = [range(start, start + 12) for start in range(0, 400, 2)]
    sets = [{"everywhere", *rng.sample(pool, rng.randint(3, 9))} for pool in pools]
    expected = {
        (*sorted([str(i), str(j)]), len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) / len(a | b) >= 0.3
    }
    actual = collect_rows(
        find_similar_sets(
            make_group_items_df(spark, sets).toDF("set_id", "element"), 0.3, 5
        )
    )
    assert sorted(actual) == sorted(expected) and len(expected) > 100


def test_prefix_filter_ignores_elements_common_to_all_sets(spark):
    sets = [
        [f"own {n}", f"chain {n}", f"chain {n + 1}", "all", "also all"]
        for n in range(5_000)
    ]
    elements_df = make_group_items_df(spark, sets).toDF("set_id", "element")
    sizes_df = elements_df.groupBy("set_id").agg(F.count("*").alias("size"))
    assert find_prefix_candidates(elements_df, sizes_df, 0.3).count() == 4_999


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    components = [
        [(n, n + 1) for n in range(2, 120)],
        [(500, leaf) for leaf in range(200, 300)],
        [(7000, 7001), (7001, 7002), (7002, 7000), (7001, 7000)],
    ]
    edges = [(str(a), str(b)) for component in components for a, b in component] + [
        ("alone", "alone")
    ]
    node_sets = [
        {str(node) for edge in component for node in edge} for component in components
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a string, b string")),
        [(node, min(nodes)) for nodes in node_sets for node in nodes],
    )


def test_pagerank_matches_numpy_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 9), (0, 3, 4), (2, 3, 5), (4, 5, 7)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * weights @ (scores / weights.sum(axis=0))
    expected = [(str(node), float(score)) for node, score in enumerate(scores)]
    assert_same_rows(pagerank(make_edges_df(spark, edges), iterations=7), expected)


def test_community_detection_recovers_weakly_linked_cliques(spark):
    cliques = [range(start, start + 6) for start in (10, 20, 30, 40)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(10, 21, 1), (22, 33, 1), (98, 99, 3)]
    expected = [
        (str(node), str(min(group))) for group in [*cliques, (98, 99)] for node in group
    ]
    assert_same_rows(detect_communities(make_edges_df(spark, edges)), expected)
