"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. All but the last return rows of the `documents` table, with any
extra columns unchanged. The first drops null and empty texts, and the second drops duplicate rows.
Null ids, languages and sources pass through, and an empty corpus produces an empty token store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import OverlapRule, drop_contaminated
from tillhouse.llm.jaccard import SimilarityRule, drop_near_duplicates
from tillhouse.llm.language import filter_by_language, train_language_model
from tillhouse.llm.mixing import MixConfig, mix_sources
from tillhouse.llm.queries import store_and_list_tokens
from tillhouse.sources.scratch import materialize_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose top language score is below 0.5."""
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), OverlapRule(window_words=10)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return mix_sources(
        docs, MixConfig(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return the documents read back from it.

    The store is written to a new directory at `spark.tillhouse.tokenStore`, or to scratch space
    if that is unset.
    """
    return store_and_list_tokens(
        docs, spark.conf.get("spark.tillhouse.tokenStore", None)
    )


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
