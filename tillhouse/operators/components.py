"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` that has an edge with its `component`, the smallest reachable node id.

    `links` is an edge list with two columns of node ids; self-loops are ignored. Each iteration
    draws a new random ordering and merges every node into the minimum of itself and its neighbours.
    The graph shrinks by a constant factor per iteration, regardless of path length or node degree.
    """
    edges = materialize(_normalize_edges(links.toDF("a", "b")))
    merges = [_select_parents(edges, seed=0)]
    while not (edges := materialize(_contract(edges, merges[-1]))).isEmpty():
        merges.append(_select_parents(edges, seed=len(merges)))

    roots = merges.pop()
    for parents in reversed(merges):
        joined = skew_join(parents, roots.toDF("parent", "root"), "parent", "left")
        roots = joined.select("node", coalesce("root", "parent").alias("parent"))
    roots = materialize(roots)
    component_ids = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return skew_join(roots, component_ids, "parent").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    a, b = [
        struct(xxhash64(lit(seed), col), F.col(col).alias("id")) for col in ("a", "b")
    ]
    return (
        edges.select(explode(array("a", "b")).alias("node"), least(a, b).alias("offer"))
        .groupBy("node")
        .agg(F.min("offer")["id"].alias("parent"))
    )


def _contract(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = skew_join(edges, merges.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("parent", endpoint)
    return _normalize_edges(edges)
