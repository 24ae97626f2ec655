"""Test the byte-level CNN with gradient checks and held-out texts in synthetic languages."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import SYLLABLES, documents, generate_text
from tillhouse.llm import byte_network
from tillhouse.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 5
    rows = [
        (n, generate_text(rng, language, 40), language)
        for n, language in enumerate(languages)
    ]
    rows += [(None, None, "xx"), (None, "123", "yy"), (None, "kato", None), rows[0]]
    return train_language_model(documents(spark, rows), sample_rows=150, steps=200)


def test_classifies_held_out_documents_using_full_text(spark, model):
    rng = random.Random(2)
    rows = [
        (1, generate_text(rng, lang, rng.randint(4, 90)), lang)
        for lang in [*SYLLABLES] * 50
    ]
    rows.append(
        (
            None,
            generate_text(rng, "aa", 20_000) + generate_text(rng, "bb", 400_000),
            "bb",
        )
    )
    predictions = (
        identify_languages(documents(spark, rows), model).drop("text").collect()
    )
    assert model.languages == ("aa", "bb", "cc") and len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 😀!"),
        *[(None, "katomi mika toto")] * 2,
        (4, "жа 語ñu"),
    ]
    docs = documents(spark, rows)
    predictions_df = identify_languages(docs, model).select("lang_pred", "score")
    assert collect_rows(predictions_df)[:3] == [("und", 0.0)] * 3
    assert_same_rows(filter_by_language(docs, model), collect_rows(docs)[3:])
    assert_same_rows(
        filter_by_language(docs, model, languages=["cc"]), collect_rows(docs)[5:]
    )


def test_empty_training_set(spark):
    model = train_language_model(documents(spark, []))
    assert collect_rows(identify_languages(documents(spark, []), model)) == []
    assert (
        identify_languages(documents(spark, [(1, "kato")]), model).first().lang_pred
        == "und"
    )


def test_windows_cover_every_byte():
    texts = [b"a", b"b" * 62, b"c" * 63, bytes(range(97, 123)) * 9]
    windows, lengths, offsets = byte_network.split_into_windows(texts)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        reconstructed = b"".join(
            windows[n, : lengths[n]].tobytes() for n in range(start, stop)
        )
        assert reconstructed == b" " + text + b" "


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = [b"one short text", b"and another"]
    labels = [2, 0]
    params = (
        param + rng.normal(0, 0.01, param.shape)
        for param in byte_network.init_network(3, rng)
    )
    network = byte_network.ByteCNN(*params)

    def compute_loss():
        return -np.log(network.classify(texts)[[0, 1], labels]).mean()

    gradients = network.gradients(
        byte_network.split_into_windows(texts)[0], np.array(labels)
    )
    for param, gradient in zip(network, gradients):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )
