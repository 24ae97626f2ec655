"""Helpers for reading, keying and materializing corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, xxhash64

from tillhouse.sources.files import join_path
from tillhouse.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `embeddings` or `benchmark` from a corpus folder."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def row_key() -> Column:
    """Build a join key from a document's id and text, so null and duplicate ids join correctly.

    The text is included as a 64-bit hash, since millions of rows may have the same id or none.
    """
    key_parts = (col("doc_id").cast("long"), xxhash64("text"))
    return concat_ws(":", *[coalesce(F.hex(part), lit("")) for part in key_parts])


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id`, `key` and `text` to avoid column name collisions downstream."""
    return docs_df.select(col("doc_id").cast("long"), row_key().alias("key"), "text")


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so a chain of
    corpus-sized shuffles would need disk space for all of them at once.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)
