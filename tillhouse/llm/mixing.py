"""Mix sources to target weights with weighted fair queueing, using only built-in Spark operators.

Each source is a queue of its documents in a seeded random order, repeated up to `max_epochs` times.
A document's virtual finish time is its source's cumulative word count divided by the source's
weight (Demers, Keshav and Shenker, 1989). Sorting all documents by finish time and truncating at
the budget gives each source its share throughout the mix. When a source is exhausted, its remaining
share is redistributed to the others in proportion to their weights.

Size is the number of words, split on ASCII whitespace. A null or blank text has size 0 and is never
sampled. A null source is treated like any other source. Duplicate rows and rows with null ids count
as separate documents, and ties are broken by content, so results are deterministic. Empty input
produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import row_key, materialize_and_free_shuffles
from tillhouse.operators.ordered import with_exclusive_cumsum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Target mix settings. The word budget is `budget_share` times the corpus's total word count.

    `weights` maps sources to weights; sources missing from the mapping are excluded. If it is a
    sequence, the weights are assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a budget of 0 or more, and an epoch at least"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many words the mix samples from each row of `docs` (`doc_id`, `text`, `source`).

    Returns `doc_id`, `size`, `source_size`, `target` (the source's target word count), `taken`
    (words sampled across all epochs) and `source`. Other columns are ignored.
    """
    queued_df, schedule_df = _build_sampling_schedule(docs, config)
    sampled_words_df = schedule_df.groupBy("entry").agg(F.sum("size").alias("taken"))
    return queued_df.join(sampled_words_df, "entry", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "queue.source",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), position: str | None = None
) -> DataFrame:
    """Return the mixed dataset, with each row and all of its columns once per time it is sampled.

    If `position` is given, a column of that name holds the row's word offset in the mix. Sort by it
    to interleave the sources evenly.
    """
    _, schedule_df = _build_sampling_schedule(docs, config)
    samples_df = materialize_and_free_shuffles(
        schedule_df.select("identity", "words_before")
    )
    keyed_df = docs.select(
        _row_fingerprint().alias("identity"), struct("*").alias("row")
    )
    mixed_df = keyed_df.dropDuplicates(["identity"]).join(samples_df, "identity")
    if position:
        mixed_df = mixed_df.withColumn(
            "row", col("row").withField(position, col("words_before"))
        )
    return mixed_df.select("row.*")


def _row_fingerprint() -> Column:
    """Return a fingerprint computed from all of a row's columns."""
    return concat_ws(":", row_key(), F.hex(xxhash64(struct("*").cast("string"))))


def _build_sampling_schedule(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their queue offsets, and the samples that fit within the budget."""
    source = col("source").cast("string")
    doc_sizes_df = materialize_and_free_shuffles(
        docs.select(
            col("doc_id").cast("long"),
            _row_fingerprint().alias("identity"),
            xxhash64(lit(config.seed), row_key()).alias("draw"),
            struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
                "queue"
            ),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    source_sizes_df = doc_sizes_df.groupBy("queue").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = materialize_and_free_shuffles(
        _with_weights(source_sizes_df, config.weights)
    )
    budget = config.budget_share * (
        sources_df.agg(F.sum("source_size")).first()[0] or 0
    )
    capacity = col("source_size") * config.max_epochs
    weight = col("weight")
    target_words = least(
        capacity, weight * _compute_words_per_weight(sources_df, capacity, budget)
    )
    sources_df = sources_df.withColumn(
        "target", when(weight > 0, target_words).otherwise(0.0)
    )

    offsets_df = with_exclusive_cumsum(
        doc_sizes_df, ["queue"], ["draw", "identity"], "size", "sent"
    )
    entry_key = struct("queue", "sent", "size").alias("entry")
    queued_df = (
        materialize_and_free_shuffles(offsets_df)
        .join(sources_df, "queue")
        .select("*", entry_key)
    )

    cumulative_words = col("epoch") * col("source_size") + col("sent") + col("size")
    samples_df = (
        queued_df.filter((col("size") > 0) & (weight > 0))
        .withColumn("epoch", explode(lit(list(range(config.max_epochs)))))
        .select(
            "entry",
            "identity",
            "size",
            (cumulative_words / weight).alias("finish_time"),
        )
    )
    schedule_df = with_exclusive_cumsum(
        samples_df, [], ["finish_time", "entry"], "size", "words_before"
    )
    # Include the sample that crosses the budget boundary if at least half of it fits.
    return queued_df, schedule_df.filter(
        col("words_before") + col("size") / 2 <= budget
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source = col("queue.source")
        weight_cases = [
            when(source.eqNullSafe(name), float(weights[name])) for name in weights
        ]
        return sources_df.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked_df = with_exclusive_cumsum(sources_df, [], ["queue"], lit(1), "rank")
    weight_array = lit([float(weight) for weight in weights])
    return ranked_df.withColumn(
        "weight", weight_array[col("rank") % len(weights)]
    ).drop("rank")


def _compute_words_per_weight(
    sources_df: DataFrame, capacity: Column, budget: float
) -> float:
    """Return the words per unit of weight, redistributing excess until no source is over capacity."""
    words_per_weight, prev_n_exhausted = 0.0, None
    while True:
        is_exhausted = capacity <= col("weight") * words_per_weight
        n_exhausted, exhausted_words, active_weight = (
            sources_df.filter("weight > 0")
            .agg(
                count_if(is_exhausted),
                F.sum(when(is_exhausted, capacity)),
                F.sum(when(~is_exhausted, col("weight"))),
            )
            .first()
        )
        if not active_weight:
            return math.inf
        if n_exhausted == prev_n_exhausted:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - (exhausted_words or 0)) / active_weight
        )
        prev_n_exhausted = n_exhausted
