"""Community detection using a parallel Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.skew import get_hot_key_threshold
from tillhouse.sources.scratch import materialize

# One in this many nodes skips each iteration, to break oscillation between neighbours.
_MOVE_SKIP_PERIOD = 5
# Approximate upper bound on the edges in one adjacency list row.
_MAX_EDGES_PER_LIST = 1_024


def detect_communities(edges: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return each `node` with its `community`, identified by the community's smallest node id.

    `edges` has `source`, `target` and `weight`, contains every edge in both directions, and is read
    more than once. At each level, nodes move to their best neighbouring community until modularity
    stops improving, then each community is contracted into one node. The algorithm stops at the
    first level with no improvement; gains of `tolerance` or less are ignored. Nodes move only along
    edges, so no community spans two connected components.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    nodes = materialize(_index_nodes(_compute_node_stats(edges)))
    membership = nodes.selectExpr("source AS node", "number AS source")
    while True:
        adjacency = materialize(_build_adjacency_lists(edges, nodes))
        if (
            assignments := _optimize_assignments(
                adjacency, nodes, total_weight, tolerance
            )
        ) is None:
            break
        edges = materialize(_contract_communities(adjacency, assignments))
        nodes = materialize(
            _compute_node_stats(edges).withColumn("number", col("source"))
        )
        reassigned = skew_join(membership, assignments, "source")
        membership = reassigned.select("node", col("community").alias("source"))
    membership = materialize(membership)
    community_ids = membership.groupBy("source").agg(F.min("node").alias("community"))
    return skew_join(membership, community_ids, "source").select("node", "community")


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute node `strength` and `degree`, and flag as `hub` those too large for one task."""
    aggs = [F.sum("weight").alias("strength"), count("*").alias("degree")]
    return (
        edges.groupBy("source")
        .agg(*aggs)
        .withColumn("hub", col("degree") > get_hot_key_threshold(edges))
    )


def _index_nodes(nodes: DataFrame) -> DataFrame:
    """Add an order-preserving index, `number`, whose remainder sets the iterations a node skips."""
    skip_offset = pmod(xxhash64("source"), _MOVE_SKIP_PERIOD)
    node_index = monotonically_increasing_id() * _MOVE_SKIP_PERIOD + skip_offset
    return materialize(nodes).orderBy("source").withColumn("number", node_index)


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect incoming edges (`links`) per `target` index, with edges from hubs in separate rows.

    Every node gets a zero-weight self-loop so that its current community is always a candidate.
    """
    sources = nodes.select("source", "number", "strength", "hub")
    targets = nodes.selectExpr("source AS target", "number AS end", "degree")
    indexed_edges = skew_join(skew_join(edges, sources, "source"), targets, "target")
    self_loops = nodes.withColumns({"end": col("number"), "weight": lit(0)})
    bucket = pmod(xxhash64("number"), ceil(col("degree") / _MAX_EDGES_PER_LIST))
    edge = struct(col("number").alias("source"), "strength", "weight")
    return (
        union_all([indexed_edges, self_loops])
        .groupBy(col("end").alias("target"), "hub", bucket.alias("part"))
        .agg(collect_list(edge).alias("links"))
        .drop("part")
    )


def _optimize_assignments(
    adjacency: DataFrame, nodes: DataFrame, total_weight: float, tolerance: float
) -> DataFrame | None:
    """Return the best assignments found by local moves, or None if none improve on singletons."""
    has_hubs = not nodes.filter("hub").isEmpty()
    assignments = nodes.selectExpr(
        "number AS source", "strength", "number AS community"
    )
    best, modularity = None, -math.inf
    for iteration in itertools.count():
        updated = materialize(
            _move_nodes(adjacency, assignments, total_weight, iteration, has_hubs)
        )
        prev_modularity = modularity
        modularity = updated.agg(F.sum("quality_before")).first()[0] or 0.0
        if modularity - prev_modularity <= tolerance:
            return best
        assignments, best = updated.drop("quality_before"), (
            assignments if iteration else None
        )


def _move_nodes(
    adjacency: DataFrame,
    assignments: DataFrame,
    total_weight: float,
    iteration: int,
    has_hubs: bool,
) -> DataFrame:
    """Assign each node to the current or neighbouring community with the highest modularity gain.

    A single shuffle groups the candidate communities by node. Candidates for hubs are aggregated
    and filtered first to avoid skew; few remain, since few communities have a higher total strength
    than a hub.

    Summed over all nodes, `quality_before` is the modularity of `assignments`, minus a constant.
    """
    is_current = col("stays")
    strength = col("strength")
    volume_without_node = col("mass") - when(is_current, strength).otherwise(0)
    gain = col("tie") - strength / total_weight * volume_without_node
    is_skipped = lit(iteration > 0) & (
        col("source") % _MOVE_SKIP_PERIOD == iteration % _MOVE_SKIP_PERIOD
    )
    # Two singletons could swap communities forever, so only the lower-strength one may move.
    is_eligible = is_current | (
        expr("(mass, community) > (strength, source)") & ~is_skipped
    )

    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("mass"))
    target_communities = skew_join(
        assignments.selectExpr("source AS target", "community"), volumes, "community"
    )
    candidates = _build_candidates(adjacency.filter("NOT hub"), target_communities)
    if has_hubs:
        candidates = candidates.unionByName(
            _aggregate_candidates(
                _build_candidates(adjacency.filter("hub"), target_communities)
            ).filter(is_eligible)
        )
    return (
        _aggregate_candidates(candidates.repartition("source"))
        .filter(is_eligible)
        .groupBy("source")
        .agg(
            F.max("strength").alias("strength"),
            F.max(struct(gain, is_current, "community"))["community"].alias(
                "community"
            ),
            F.sum(when(is_current, gain / total_weight)).alias("quality_before"),
        )
    )


def _build_candidates(adjacency: DataFrame, target_communities: DataFrame) -> DataFrame:
    """Return one row per edge, with the target's community as a candidate for the source."""
    edges = skew_join(adjacency, target_communities, "target").select(
        *target_communities.columns, inline("links")
    )
    weight_expr = "IF(source = target, 0, weight) AS tie"
    is_current_expr = "source = target AS stays"
    return edges.selectExpr(
        "source", "strength", "community", "mass", weight_expr, is_current_expr
    )


def _aggregate_candidates(candidates: DataFrame) -> DataFrame:
    grouped = candidates.groupBy("source", "strength", "community", "mass")
    return grouped.agg(F.sum("tie").alias("tie"), bool_or("stays").alias("stays"))


def _contract_communities(adjacency: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each community into one node, merging its internal edges into a self-loop."""
    targets = skew_join(
        adjacency, assignments.selectExpr("source AS target", "community"), "target"
    )
    edges = targets.select(col("community").alias("target"), inline("links"))
    relabeled = skew_join(edges, assignments.select("source", "community"), "source")
    grouped = relabeled.groupBy(col("community").alias("source"), "target")
    return grouped.agg(F.sum("weight").alias("weight"))
