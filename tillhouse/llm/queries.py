"""Queries that run each operator on a corpus directory and return a compact summary."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import OverlapRule, find_contamination
from tillhouse.llm.jaccard import SimilarityRule, jaccard_components
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.substrings import remove_repeats
from tillhouse.llm.templates import extract_main_text
from tillhouse.llm.token_store import read_tokens, write_tokens
from tillhouse.llm.tokenisation import Vocabulary
from tillhouse.llm.warc import read_records, resolve_revisits, write_archives
from tillhouse.sources.scratch import scratch_path


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, SimilarityRule(shingle_words=3, threshold=0.9))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return a checksum for each."""
    return store_and_list_tokens(read_table(spark, data_dir, "documents"))


def store_and_list_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the word-level BPE in `tokenizer_dir` or $TOKENIZER_DIR and read the store back.

    If `folder` is omitted, the store is written to scratch space that is deleted when the
    application ends.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, folder, Vocabulary.from_file(vocab_path, end_id=2, by_word=True))
    return read_tokens(docs.sparkSession, folder, with_ids=False)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~is_held_out))
    predictions_df = identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files and return the records with revisits resolved."""
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=1000)
    records_df = resolve_revisits(read_records(spark, folder, with_payloads=False))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), vectors, count=10
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 35 words and hash the remaining text."""
    cleaned_df = remove_repeats(read_table(spark, data_dir, "documents"), window=35)
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents share 10 consecutive words with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, OverlapRule(window_words=10)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights of 5, 2 and 1 and at most three epochs."""
    config = MixConfig(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)
    return plan_mix(read_table(spark, data_dir, "documents"), config)
