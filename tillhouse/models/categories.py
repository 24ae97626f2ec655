"""Product categories predicted from names and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
    try_divide,
    when,
)

from tillhouse.operators.joins import skew_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.lake import InputTables
from tillhouse.sources.scratch import materialize

# Sentinel token added to every product. Its count per category gives the class prior, and it
# ensures that every product joins to every category, even if the product has no text.
_ALL_PRODUCTS_TOKEN = ""
# Smoothing pseudo-count per word, split across categories by their share of all words.
_PRIOR_WORD_COUNT = 10


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's category, to impute missing values and flag likely mislabels.

    The model is naive Bayes over each product's distinct words. It consists only of counts, so
    subtracting a product's own contribution gives an exact leave-one-out prediction.
    """
    raw_products = InputTables(spark, data_dir)["product"].dropna(subset="product_id")
    products = raw_products.groupBy("product_id").agg(
        F.min("category").alias("known_category")
    )
    text = lower(concat_ws(" ", "product_name", "description"))
    tokens = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0))
    words = materialize(
        skew_join(raw_products, products, "product_id")
        .repartition(get_shuffle_partitions(spark))
        .select(
            *products.columns,
            explode(array_append(tokens, _ALL_PRODUCTS_TOKEN)).alias("word"),
        )
        .distinct()
    )
    return products.join(_predict_category(words), "product_id", "left")


def _predict_category(words: DataFrame) -> DataFrame:
    labeled = words.dropna(subset="known_category").withColumnRenamed(
        "known_category", "category"
    )
    word_counts = materialize(
        labeled.groupBy("word", "category").agg(count("*").alias("uses"))
    )
    category_sizes = materialize(
        word_counts.groupBy("category").agg(F.sum("uses").alias("size"))
    )
    total_size = category_sizes.select(F.sum("size")).scalar()
    doc_lengths = words.groupBy("product_id").agg(
        count("known_category").alias("counted_words")
    )

    is_own_category = col("known_category").eqNullSafe(col("category")).cast("int")
    word_count = col("uses") - is_own_category
    doc_length = col("counted_words")
    share = try_divide(
        col("size") - is_own_category * doc_length, total_size - doc_length
    )
    odds = when(col("word") == _ALL_PRODUCTS_TOKEN, word_count).otherwise(
        1 + word_count / (_PRIOR_WORD_COUNT * share)
    )
    matches = skew_join(
        skew_join(words, doc_lengths, "product_id"), word_counts, "word"
    )
    return (
        skew_join(matches, category_sizes, "category")
        .filter(word_count > 0)
        .groupBy("product_id", "category")
        .agg(F.sum(log(odds)).alias("log_odds"))
        .groupBy("product_id")
        .agg(
            F.max(struct("log_odds", "category"))["category"].alias(
                "predicted_category"
            )
        )
    )
