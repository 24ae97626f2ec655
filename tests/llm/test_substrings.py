"""Test suffix-tree substring deduplication against brute-force n-gram counting."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import remove_repeats_brute_force
from tests.llm.made_up import documents, apply_random_edits, prose, with_edge_case_rows
from tillhouse.llm import substrings
from tillhouse.llm.substrings import remove_repeats, find_repeated_suffixes
from tillhouse.llm.words import TokenizedTexts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    passages = [prose(rng, length) for length in (12, 34, 35, 36, 80)]
    word_lists = [
        prose(rng, rng.randint(0, 60))
        + rng.choice(passages)
        + prose(rng, rng.randint(0, 60))
        for _ in range(300)
    ]
    intra_doc_repeat = prose(rng, 40)
    long_doc = prose(rng, 50_000)
    word_lists += [
        intra_doc_repeat + ["between"] + intra_doc_repeat,
        ["la"] * 36,
        ["di"] * 35,
        ["tick", "tock"] * 500,
    ]
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc[-2000:], 30),
        [word.upper() for word in passages[-1]],
    ]
    return with_edge_case_rows(
        [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    )


@pytest.mark.parametrize(
    "window, group_bytes", [(35, 8 << 20), (35, 10_000), (2, 40_000)]
)
def test_remove_repeats_matches_brute_force(spark, rows, window, group_bytes):
    cleaned_df = remove_repeats(documents(spark, rows), window, group_bytes)
    assert_same_rows(
        cleaned_df.drop("repeats"), list(remove_repeats_brute_force(rows, window))
    )


def test_overlapping_windows_merge_into_maximal_repeats(spark):
    docs = documents(spark, [(1, "x a b c d e y p q r"), (2, "a b c d e z p q r")])
    assert sorted(collect_rows(remove_repeats(docs, window=3))) == [
        (1, 10, 8, [{"start": 1, "end": 6}, {"start": 7, "end": 10}], "x y"),
        (2, 9, 8, [{"start": 0, "end": 5}, {"start": 6, "end": 9}], "z"),
    ]


def test_line_shared_by_all_documents_does_not_skew_partitions(spark):
    rng = random.Random(2)
    shared_line = prose(rng, 25)
    texts = [
        " ".join(prose(rng, 10) + shared_line + prose(rng, 10)) for _ in range(2000)
    ]
    docs = documents(spark, list(enumerate(texts))).select("text")
    plan = substrings._plan_partitions(docs, window=35, group_bytes=20_000)
    _, groups = substrings._assign_suffix_groups(TokenizedTexts(pa.array(texts)), plan)
    assert np.bincount(groups).max() < 3 * len(groups) / plan.groups


def test_empty_input_and_null_text(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []
    assert collect_rows(remove_repeats(documents(spark, [(1, None)]))) == [
        (1, 0, 0, [], "")
    ]


@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 6))
@settings(database=None, deadline=None)
def test_find_repeated_suffixes_matches_brute_force(symbols, depth):
    prefixes = [
        symbols[start : start + depth] for start in range(len(symbols) - depth + 1)
    ]
    repeated_starts = find_repeated_suffixes(
        np.array(symbols, int), np.arange(len(prefixes)), depth
    )
    assert repeated_starts.tolist() == [
        start for start, prefix in enumerate(prefixes) if prefixes.count(prefix) > 1
    ]
