"""Test source mixing by weighted fair queueing against hand-computed shares."""

import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import documents, split_words
from tillhouse.llm.mixing import MixConfig, mix_sources, plan_mix


@pytest.fixture(scope="module")
def rows():
    """Sources B, a, é and null, with weights 5, 2, 1 and 5 and 100, 6000, 3000 and 900 words."""
    rng, generated_rows = random.Random(1), []
    for source, remaining_words in (("B", 100), ("a", 6000), ("é", 3000), (None, 880)):
        while remaining_words:
            size = min(remaining_words, rng.randint(1, 30))
            generated_rows.append(
                (len(generated_rows), "\n".join(["word"] * size), None, source)
            )
            remaining_words -= size
    duplicate_row = (None, "these ten words are in this row and its twin", None, None)
    return [
        *generated_rows,
        duplicate_row,
        duplicate_row,
        (-1, None, None, "a"),
        (-2, " ", None, "B"),
    ]


def test_sources_reach_their_targets(spark, rows):
    plan_df = plan_mix(documents(spark, rows))
    plan_rows = plan_df.collect()
    assert Counter((r.doc_id, r.size) for r in plan_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    # B and null are capped at three epochs, and the remaining 7000 words are split 2:1.
    expected = [
        ("B", 100, 300),
        ("a", 6000, 14000 / 3),
        ("é", 3000, 7000 / 3),
        (None, 900, 2700),
    ]
    assert_same_rows(
        list({(r.source, r.source_size, r.target) for r in plan_rows}), expected
    )
    for source, _, target in expected:
        source_rows = [row for row in plan_rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 40
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1
    assert_same_rows(
        plan_mix(documents(spark, rows[::-1]).repartition(5)), collect_rows(plan_df)
    )


def test_every_prefix_of_the_mix_matches_source_weights(spark, rows):
    docs = documents(spark, rows)
    mixed_df = mix_sources(
        docs, MixConfig({"a": 1, "é": 3}, budget_share=0.8), position="start"
    )
    assert mixed_df.columns == docs.columns
    word_counts = Counter()
    for row in mixed_df.orderBy("start").collect():
        assert row.start == word_counts.total()
        word_counts[row.source] += len(split_words(row.text))
        assert abs(word_counts["a"] - word_counts["é"] / 3) <= 30
    assert word_counts.keys() == {"a", "é"} and abs(word_counts.total() - 8000) <= 15


def test_oversized_budget_repeats_long_text_up_to_max_epochs(spark):
    docs = documents(spark, [(1, "word " * 300_000, None, "a"), (2, None, None, "b")])
    assert_same_rows(
        plan_mix(docs, MixConfig(budget_share=9, max_epochs=2)),
        [(1, 300_000, 300_000, 600_000.0, 600_000, "a"), (2, 0, 0, 0.0, 0, "b")],
    )


def test_empty_input(spark):
    assert collect_rows(plan_mix(documents(spark, []))) == []
