"""Market basket analysis: co-purchased products and product similarity by shared buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, size

from tillhouse.operators.communities import detect_communities
from tillhouse.operators.cooccurrence import (
    frequent_pairs,
    frequent_itemsets,
    group_sizes,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.similarity import find_similar_sets
from tillhouse.orders import filter_live_lines, live_orders, get_purchases
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

# Minimum number of baskets that must contain both products to create an edge between them.
MIN_BASKETS_PER_EDGE = 3


def get_basket_items(inputs: InputTables) -> DataFrame:
    """Return the distinct products (`item`) of each live order (`group`)."""
    lines = inputs["order_item"].select("order_id", "product_id").dropna()
    return materialize(
        filter_live_lines(lines, inputs["order"]).distinct().toDF("group", "item")
    )


def build_copurchase_graph(
    inputs: InputTables, min_baskets: int = MIN_BASKETS_PER_EDGE
) -> DataFrame:
    """Return co-purchase edges in both directions, weighted by the number of shared baskets."""
    pairs = materialize(frequent_pairs(get_basket_items(inputs), min_baskets))
    edges = pairs.union(pairs.select("item_b", "item_a", "pair_count"))
    return edges.toDF("source", "target", "weight")


def product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_BASKETS_PER_EDGE
) -> DataFrame:
    """Find frequently co-purchased product pairs, with lift and confidence in both directions."""
    basket_items = get_basket_items(InputTables(spark, data_dir))
    basket_sizes = materialize(group_sizes(basket_items))
    basket_count = basket_sizes.count()
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_baskets, sizes=basket_sizes)
    for side in ("a", "b"):
        pairs = skew_join(pairs, item_counts.toDF(f"item_{side}", side), f"item_{side}")
    pair_count = col("pair_count")
    lift = (
        pair_count.cast("double") * basket_count / (col("a").cast("double") * col("b"))
    )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        pair_count,
        (pair_count / col("a")).alias("confidence_a"),
        (pair_count / col("b")).alias("confidence_b"),
        lift.alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10
) -> DataFrame:
    """Find all itemsets of three or more products that occur in at least `min_baskets` baskets."""
    itemsets = frequent_itemsets(
        get_basket_items(InputTables(spark, data_dir)), min_baskets, min_size=3
    )
    return itemsets.select(
        array_join("items", "|").alias("products"),
        size("items").alias("set_size"),
        col("group_count").alias("basket_count"),
    )


def product_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the degree and weighted PageRank of each product in the co-purchase graph."""
    edges = build_copurchase_graph(InputTables(spark, data_dir))
    degrees = edges.groupBy(col("source").alias("node")).agg(
        count("*").alias("neighbour_count")
    )
    return degrees.join(pagerank(edges, iterations), "node").withColumnRenamed(
        "node", "product_id"
    )


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products in the co-purchase graph."""
    edges = build_copurchase_graph(InputTables(spark, data_dir))
    communities = detect_communities(edges).toDF("product_id", "community_id")
    community_sizes = communities.groupBy("community_id").agg(
        count("*").alias("community_size")
    )
    return skew_join(communities, community_sizes, "community_id")


def similar_products(
    spark: SparkSession, data_dir: str, threshold: float = 0.3, min_buyers: int = 5
) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of their buyer sets."""
    inputs = InputTables(spark, data_dir)
    purchases = get_purchases(inputs["order_item"], live_orders(inputs["order"]))
    buyer_sets = materialize(purchases.distinct().toDF("set_id", "element"))
    pairs = find_similar_sets(buyer_sets, threshold, min_buyers)
    return pairs.toDF("product_a", "product_b", "shared_buyers", "similarity")
