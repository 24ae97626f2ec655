"""Product recommendations based on popularity within clusters of similar customers."""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.dates import today
from tillhouse.operators.joins import skew_join, semi_join
from tillhouse.operators.ordered import top_n_per_group, with_exclusive_cumsum
from tillhouse.orders import live_orders, get_purchases
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

_RANKS_PER_ROW = _LINKS_PER_ROW = 1_000
_PAIR_COLUMNS = ("customer_id", "product_id")


class _ClusterLinkCounts(NamedTuple):
    """Edge counts per node and cluster (`ties`), and the neighbour assignments used (`homes`)."""

    ties: DataFrame
    homes: DataFrame


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date | None = None, count: int = 10
) -> DataFrame:
    """Recommend products that each customer has not bought, based on purchases before `cutoff`.

    The cutoff defaults to today.
    """
    inputs = InputTables(spark, data_dir)
    past_orders = live_orders(inputs["order"]).filter(
        col("order_day") < (cutoff or today())
    )
    return recommend(
        materialize(get_purchases(inputs["order_item"], past_orders).distinct()), count
    )


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return up to `count` unpurchased products per customer, with rank (`place`) and `score`.

    `purchases` holds distinct `customer_id` and `product_id` pairs, and is read more than once. The
    score is the fraction of customers in the same cluster who bought the product. If the cluster
    has too few candidates, overall best sellers are appended with scores of zero or less. All
    purchases are used, and the cost scales with their number, not with customers times products.
    """
    clusters = cluster_customers(purchases)
    cluster_recs = materialize(
        _top_unseen_products(purchases, clusters, purchases, count)
    )
    rec_counts = cluster_recs.groupBy("customer_id").agg(F.count("*").alias("filled"))
    underfilled = clusters.join(rec_counts, "customer_id", "left").fillna(0, "filled")
    underfilled = materialize(underfilled.filter(col("filled") < count))
    if underfilled.isEmpty():
        return cluster_recs
    excluded = materialize(
        semi_join(
            purchases.unionByName(cluster_recs[_PAIR_COLUMNS]),
            underfilled,
            "customer_id",
        )
    )
    best_sellers = _top_unseen_products(
        purchases, clusters.withColumn("taste", lit(0)), excluded, count
    )
    rank = (col("filled") + col("place")).cast("int")
    fallback_recs = best_sellers.join(underfilled, "customer_id").filter(rank <= count)
    return cluster_recs.union(
        fallback_recs.select("customer_id", rank, "product_id", col("score") - 1)
    )


def cluster_customers(purchases: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Assign each `customer_id` a cluster (`taste`) by label propagation on the purchase graph.

    Customers and products are alternately assigned to the cluster where their edge count most
    exceeds the expected count (Barber and Clark, 2009). Bipartite modularity never decreases, and
    iteration stops when it improves by no more than `tolerance`. Counts are updated incrementally,
    using only the edges of nodes that changed cluster.
    """
    num_edges = purchases.count() or 1
    modularity = -math.inf
    customer_nodes, product_nodes = run_concurrently(
        purchases.sparkSession, lambda key: _index_nodes(purchases, key), _PAIR_COLUMNS
    )
    customer_adjacency, product_adjacency = _build_adjacency_lists(
        purchases, customer_nodes, product_nodes
    )
    product_clusters = product_nodes.select("node", "links", col("node").alias("taste"))
    customer_counts = product_counts = None
    while True:
        customer_clusters, customer_counts = _assign_best_clusters(
            product_adjacency, product_clusters, customer_counts, num_edges
        )
        prev_modularity = modularity
        modularity = (customer_clusters.agg(F.sum("gain")).first()[0] or 0) / num_edges
        if modularity - prev_modularity <= tolerance:
            return materialize(
                customer_clusters.join(customer_nodes, "node").select(
                    "customer_id", "taste"
                )
            )
        product_clusters, product_counts = _assign_best_clusters(
            customer_adjacency, customer_clusters, product_counts, num_edges
        )


def _index_nodes(purchases: DataFrame, key: str) -> DataFrame:
    """Return each id with its degree (`links`) and an order-preserving `node` index."""
    degrees = materialize(purchases.groupBy(key).agg(F.count("*").alias("links")))
    return materialize(with_exclusive_cumsum(degrees, [], [key], lit(1), "node"))


def _build_adjacency_lists(
    purchases: DataFrame, *node_dfs: DataFrame
) -> list[DataFrame]:
    """Build customer and product adjacency lists (`neighbours`), split into bounded-size rows."""
    edges = purchases
    for key, nodes in zip(_PAIR_COLUMNS, node_dfs):
        num_buckets = ceil(col("links") / _LINKS_PER_ROW)
        index = nodes.select(key, "node", num_buckets).toDF(
            key, f"{key}_node", f"{key}_parts"
        )
        edges = skew_join(edges, index, key).drop(key)
    edges = materialize(edges)

    def collect_neighbours(keys: tuple[str, str]) -> DataFrame:
        source, target = (col(f"{key}_node") for key in keys)
        bucket = pmod(xxhash64(target), col(f"{keys[0]}_parts")).alias("part")
        adjacency = edges.groupBy(source, bucket).agg(sort_array(collect_list(target)))
        return materialize(adjacency.drop("part").toDF("node", "neighbours"))

    return run_concurrently(
        purchases.sparkSession, collect_neighbours, [_PAIR_COLUMNS, _PAIR_COLUMNS[::-1]]
    )


def _assign_best_clusters(
    adjacency: DataFrame,
    clusters: DataFrame,
    previous: _ClusterLinkCounts | None,
    num_edges: int,
) -> tuple[DataFrame, _ClusterLinkCounts]:
    assignments = clusters.select("node", "taste")
    edge_counts = _count_cluster_links(adjacency, assignments, previous)
    volumes = clusters.groupBy("taste").agg(F.sum("links").alias("mass"))
    edge_counts, volumes = run_concurrently(
        clusters.sparkSession, materialize, [edge_counts, volumes]
    )
    gain = (col("count") - col("links") / num_edges * col("mass")).alias("gain")
    best_clusters = materialize(
        skew_join(edge_counts, volumes, "taste")
        .groupBy("node", "links")
        .agg(F.max(struct(gain, "taste")).alias("best"))
        .select("node", "links", "best.*")
    )
    return best_clusters, _ClusterLinkCounts(edge_counts, assignments)


def _count_cluster_links(
    adjacency: DataFrame, assignments: DataFrame, previous: _ClusterLinkCounts | None
) -> DataFrame:
    """Count edges per neighbouring `node` and cluster (`taste`), and add its degree (`links`)."""
    deltas = assignments.withColumn("count", lit(1))
    if previous:
        changed = assignments.join(
            previous.homes.toDF("node", "former"), "node"
        ).filter("taste != former")
        deltas = changed.selectExpr(
            "node", "stack(2, taste, 1, former, -1) AS (taste, count)"
        )
        deltas = materialize(deltas)
    total_count = F.sum("count").alias("count")
    edge_counts = (
        skew_join(adjacency, deltas, "node")
        .select(explode("neighbours").alias("node"), "taste", "count")
        .groupBy("node", "taste")
        .agg(total_count)
    )
    if previous:
        edge_counts = edge_counts.unionByName(previous.ties.drop("links"))
    return (
        edge_counts.repartition("node")
        .groupBy("node", "taste")
        .agg(total_count)
        .filter(col("count") > 0)
        .withColumn("links", F.sum("count").over(Window.partitionBy("node")))
    )


def _top_unseen_products(
    purchases: DataFrame, clusters: DataFrame, excluded: DataFrame, count: int
) -> DataFrame:
    """For each customer in `excluded`, return their cluster's top products that are not excluded.

    A customer with n excluded products only needs the top n + `count` entries of the ranking.
    """
    cluster_sizes = clusters.groupBy("taste").agg(F.count("*").alias("customers"))
    buyer_counts = (
        skew_join(purchases, clusters, "customer_id")
        .groupBy("taste", "product_id")
        .count()
    )
    scored = skew_join(buyer_counts, cluster_sizes, "taste").select(
        "taste", "product_id", (col("count") / col("customers")).alias("score")
    )
    order_by = [desc("score"), "product_id"]
    ranking = with_exclusive_cumsum(
        materialize(scored), ["taste"], order_by, lit(1), "rank"
    )

    depth, start = col("depth"), col("start")
    end = least(start + _RANKS_PER_ROW, depth)
    depths = excluded.groupBy("customer_id").agg((F.count("*") + count).alias("depth"))
    candidate_ranks = (
        depths.join(clusters, "customer_id")
        .withColumn("start", explode(sequence(lit(0), depth - 1, lit(_RANKS_PER_ROW))))
        .repartition("customer_id", "start")
        .withColumn("rank", explode(sequence(start, end - 1)))
    )
    candidates = skew_join(candidate_ranks, ranking, ["taste", "rank"])
    unseen = skew_join(
        candidates, excluded.select(*_PAIR_COLUMNS), _PAIR_COLUMNS, "left_anti"
    )
    top_products = top_n_per_group(unseen, ["customer_id"], ["rank"], count)
    return top_products.select("customer_id", "place", "product_id", "score")
