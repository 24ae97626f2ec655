"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# Iterations within the same query plan reuse a single shuffle of the edges.
_ITERATIONS_PER_PLAN = 5


def pagerank(edges_df: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` with its `score` after a fixed number of iterations.

    `edges_df` has `source`, `target` and `weight`, lists every edge in both directions, and is read
    more than once. Contributions to a high-degree node are partially aggregated before the shuffle.
    """
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("strength"))
    uniform_score = 1 / max(out_weights_df.count(), 1)
    transitions_df = materialize(
        skew_join(edges_df, out_weights_df, "source").select(
            "source", "target", (col("weight") / col("strength")).alias("share")
        )
    )
    scores_df = out_weights_df.select("source", lit(uniform_score).alias("score"))
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    for iteration in range(1, iterations + 1):
        scores_df = (
            skew_join(transitions_df, scores_df, "source")
            .groupBy(col("target").alias("source"))
            .agg(updated_score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores_df = materialize(scores_df)
    return scores_df.withColumnRenamed("source", "node")
