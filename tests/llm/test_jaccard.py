"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    prose,
    table,
    split_words,
)
from tillhouse.llm import jaccard
from tillhouse.llm.jaccard import (
    SimilarityRule,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tillhouse.operators import components


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    word_lists = [prose(rng, rng.randint(1, 120), vocabulary=30) for _ in range(60)]
    for length in (12, 40, 90, 300):
        base = prose(rng, length)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, 4))[rng.randint(0, 3) :]
            for _ in range(25)
        ]
    chain = prose(rng, 400)
    word_lists += [chain[start : start + 200] for start in range(0, 200, 8)]
    long_doc = prose(rng, 60_000)
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        long_doc[:30_000] + prose(rng, 30_000),
    ]
    base_texts = [" ".join(words) for words in word_lists]
    return [*base_texts, base_texts[70].upper().replace(" ", "\n "), *EDGE_CASE_TEXTS]


def brute_force_similarity_join(texts, rule):
    shingle_sets = []
    for text in texts:
        words, size = split_words(ascii_lower(text)), rule.shingle_words
        starts = range(max(len(words) - size + 1, 1)) if words else ()
        shingle_sets.append({tuple(words[start : start + size]) for start in starts})
    edges = {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap)
        >= Fraction(str(rule.threshold))
    }
    return shingle_sets, edges


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize(
    "rule", [SimilarityRule(3, 0.9), SimilarityRule(5, 0.8, block_sets=4)]
)
def test_components_match_brute_force(spark, texts, rule):
    shingle_sets, edges = brute_force_similarity_join(texts, rule)
    labels = label_connected_components(len(texts), edges)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]
    assert_same_rows(
        jaccard_components(documents(spark, list(enumerate(texts))), rule), expected
    )


def test_finds_all_edges_between_distinct_shingle_sets(spark, texts):
    rule = SimilarityRule(2, 0.6, block_sets=7)
    shingle_sets, edges = brute_force_similarity_join(texts, rule)
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    edges_df, membership_df = jaccard_links(
        documents(spark, list(enumerate(texts))), rule
    )
    assert_same_rows(
        edges_df,
        [(a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)],
    )
    assert_same_rows(
        membership_df,
        [pair for pair in enumerate(canonical_ids) if shingle_sets[pair[0]]],
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_preserved(spark):
    twelve_words = "a b c d e f g h i j k l"
    eleven_words = "m n o p q r s t u v w"
    rows = [
        (5, twelve_words),
        (5, twelve_words),
        (4, twelve_words[:-2]),
        (None, twelve_words),
        (4, "far away"),
    ]
    rows += [
        (7, eleven_words),
        (8, eleven_words[:-2]),
        (None, "alone"),
        (9, None),
        (10, None),
    ]
    docs = documents(spark, rows)
    rule = SimilarityRule(3, 0.9)
    expected = [(5, 10, 4), (5, 10, 4), (4, 9, 4), (None, 10, 4), (4, 1, 4)]
    expected += [(7, 9, 7), (8, 8, 8), (None, 1, None), (9, 0, 9), (10, 0, 10)]
    assert_same_rows(jaccard_components(docs, rule), expected)

    deduplicated_df = drop_near_duplicates(docs.union(docs), rule)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[2], *rows[4:]])


def test_empty_input(spark):
    assert collect_rows(jaccard_components(documents(spark, []))) == []


def test_additional_orderings_prune_candidate_pairs():
    rng = random.Random(2)
    texts = pa.array(
        ["the same start " + " ".join(prose(rng, 50, 10**9)) for _ in range(40)]
    )
    shingle_sets = jaccard._build_shingle_sets(texts, 3)
    tile = [
        jaccard._TileMember(0, 0, 0, n, 0, [1], shingles)
        for n, shingles in enumerate(shingle_sets)
    ]
    baseline_count, pruned_count = (
        jaccard._find_candidate_pairs(tile, SimilarityRule(3, 0.9, orders=n)).sum()
        for n in (1, 3)
    )
    assert baseline_count == 40 * 39 / 2 and pruned_count < baseline_count / 10


def test_components_are_labeled_by_minimum_node_id(spark):
    rng = random.Random(3)
    edges = [(a, a + rng.randint(1, 9)) for a in rng.sample(range(50), 30)]
    labels = label_connected_components(60, edges)
    edges_df = table(spark, edges, a=pa.int64(), b=pa.int64()).select("a", "b")
    expected = [
        (node, labels[node]) for node in {node for edge in edges for node in edge}
    ]
    assert_same_rows(components.connected_components(edges_df), expected)


def test_short_chain_uses_distributed_contraction(spark):
    # Jaccard similarity is 9/11 between adjacent texts, but only 8/12 between texts two apart.
    rows = [
        (n, " ".join(f"w{word}" for word in range(n, n + 10))) for n in (0, 1, 2, 3, 50)
    ]
    with patch.object(
        components, "_contract", wraps=components._contract
    ) as contract_spy:
        result_df = jaccard_components(documents(spark, rows), SimilarityRule(1, 0.8))
    assert_same_rows(
        result_df, [(0, 10, 0), (1, 10, 0), (2, 10, 0), (3, 10, 0), (50, 10, 50)]
    )
    assert contract_spy.called
