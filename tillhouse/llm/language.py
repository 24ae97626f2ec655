"""Language identification with a byte-level CNN trained on labelled documents."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm import byte_network
from tillhouse.llm.byte_network import ByteCNN
from tillhouse.llm.corpus import materialize_and_free_shuffles
from tillhouse.llm.tasks import ship_package, slices

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteCNN | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.array([*self.languages, UNDETERMINED], object)
        class_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letters = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        if self.network and has_letters.any():
            probs = self.network.classify(
                texts.filter(has_letters).cast(pa.binary()).to_pylist()
            )
            class_ids[has_letters], scores[has_letters] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        columns = [pa.array(labels[class_ids], pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 8000,
    excerpt_chars: int = 512,
    steps: int = 600,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, skipping rows with a null language or no letters.

    The network is fitted on a stratified sample of at most `sample_rows` rows, with an equal quota
    per language. Each row contributes one excerpt of `excerpt_chars` characters from a pseudorandom
    offset. Sampling is based on a hash of the text, so it is deterministic across runs.
    """
    valid_rows = labelled_docs.select("text", col("lang").cast("string")).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    language_counts = materialize_and_free_shuffles(valid_rows.groupBy("lang").count())
    rows_per_language = sample_rows / max(language_counts.count(), 1)
    text_hash = pmod(xxhash64("text"), lit(2**53))
    start = 1 + text_hash % greatest(length("text") - excerpt_chars + 1, lit(1))
    excerpt = substring("text", start.cast("int"), excerpt_chars).cast("binary")
    sample = (
        valid_rows.join(language_counts, "lang")
        .withColumn("turn", text_hash / 2**53 * col("count"))
        .filter(col("turn") < rows_per_language)
        .select("turn", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(sample_rows)
        .toArrow()
    )
    if not len(sample):
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = byte_network.train(sample["excerpt"].to_pylist(), labels, steps)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score`, the predicted language and its probability.

    Predictions use the full text. A text that is null or has no letters gets `und` with score 0, as
    does every text if the model is untrained. Ties are broken alphabetically by language. Rows are
    classified independently, so duplicates and nulls in other columns are preserved. Empty input
    produces empty output.
    """
    rows = docs.drop("lang_pred", "score")
    predictions = rows.select(
        struct("*").alias("row"), _predict_language(docs.sparkSession, model)
    )
    return predictions.select("row.*", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages the model was trained on.
    """
    predictions = docs.select(
        struct("*").alias("row"), _predict_language(docs.sparkSession, model)
    )
    allowed_languages = list(model.languages if languages is None else languages)
    is_accepted = col("verdict.lang_pred").isin(allowed_languages) & (
        col("verdict.score") >= min_score
    )
    return predictions.filter(is_accepted).select("row.*")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(pa.record_batch({"text": texts}) for texts in text_batches):
            yield model.predict(batch["text"])

    ship_package(spark)
    return predict("text").alias("verdict")
