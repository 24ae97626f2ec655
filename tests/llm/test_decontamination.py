"""Test the prefix-filtered decontamination join against brute-force n-gram matching."""

import random

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import find_contamination_brute_force
from tests.llm.made_up import documents, prose, table, with_edge_case_rows
from tillhouse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("filter_bits", [2**26, 64])
def test_find_contamination_matches_brute_force(spark, filter_bits):
    rng = random.Random(1)
    questions = [prose(rng, length, 400) for length in (9, 10, 11, 30, 30, 60)]
    items = [(8 + i, " ".join(words)) for i, words in enumerate(questions)]
    items += [
        items[3],
        (2, items[3][1].upper()),
        (3, "Ünï"),
        (4, "😀, çödé"),
        (5, None),
        (6, "?!"),
    ]
    items += [(None, "ONE"), (7, "ha " * 12), (8, "two joined")]
    texts = ["ha, " * 25, " ".join(prose(rng, 40_000) + questions[1])]
    for _ in range(80):
        words, start = rng.choice(questions), rng.choice([0, 0, 1, 7])
        padding = [prose(rng, rng.choice([0, 3, 40]), 400) for _ in range(2)]
        leaked = words[start : start + rng.randint(8, 25)]
        texts.append(
            rng.choice([" ", "-", "_ "]).join(padding[0] + leaked + padding[1]).title()
        )
    texts += [" ".join(questions[1][:5]), " ".join(questions[1][5:])]
    rows = with_edge_case_rows(texts)
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        OverlapRule(filter_bits=filter_bits),
    )
    assert_same_rows(
        result_df.drop("spans"), list(find_contamination_brute_force(rows, items))
    )


def test_partial_containment_allows_a_changed_word(spark):
    items = benchmark(spark, [(1, "a b c d e f g h i j")])
    docs = documents(spark, [(1, "so a b c d X f g h i j"), (2, "a b X d e f g X i j")])
    result_df = find_contamination(docs, items, OverlapRule(containment=0.6))
    assert sorted(collect_rows(result_df)) == [
        (1, 11, 10, ["1"], [{"start": 1, "end": 11}], True),
        (2, 10, 0, [], [], False),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(
        spark, [(1, "the answer is 42"), (1, "clean"), (None, None), (None, None)]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "Answer is")]))
    assert_same_rows(clean_df, collect_rows(docs)[1:])


def test_empty_tables(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_rows(result_df) == [(1, 2, 0, [], [], False)]
    assert (
        collect_rows(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )
