"""Test the block matrix k-NN join against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import table
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import nearest_neighbours


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def brute_force_knn(queries, rows, count=10):
    for query_id, query in queries:
        min_distances = {}
        for vec_id, vector in rows:
            if vec_id != query_id and len(vector) == len(query):
                min_distances[vec_id] = min(
                    min_distances.get(vec_id, math.inf), math.dist(query, vector)
                )
        nearest = sorted(
            (distance, vec_id) for vec_id, distance in min_distances.items()
        )[:count]
        yield from (
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(nearest, 1)
        )


@pytest.mark.parametrize("block_rows", [4096, 300])
def test_nearest_neighbours_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    mixed_scale = rng.normal(size=(1500, 16)) * 10.0 ** rng.integers(-20, 20, (1500, 1))
    dense_cluster = rng.normal(size=16) + rng.normal(size=(700, 16)) * 1e-4
    gaussian = rng.normal(size=(800, 16))
    duplicates = np.ones((300, 16))
    vectors = rng.permutation(
        np.concatenate([mixed_scale, dense_cluster, gaussian, duplicates]).astype("f4")
    )
    rows = [*enumerate(vectors.tolist()), (5000, [1.0, 2.0]), (5001, [4.0, 6.0])]
    rows += [*rows[:200], *[(7, rows[0][1])] * 30]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None] * 16,
        [math.nan] * 16,
        [1.0] * 15 + [-math.inf],
    ]
    invalid_rows = [
        (6000 + 50 * n, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(None, [1.0] * 16)]

    corpus_df = embeddings(spark, rows + invalid_rows)
    result_df = nearest_neighbours(
        corpus_df.filter("vec_id % 50 = 0"), corpus_df, block_rows=block_rows
    )
    queries = {vec_id: vector for vec_id, vector in rows if vec_id % 50 == 0}
    assert_same_rows(result_df, list(brute_force_knn(queries.items(), rows)))


def test_multiple_query_blocks_with_fewer_than_k_candidates(spark):
    rows = [(n, [float(n * n), 1.0]) for n in range(6)]
    corpus_df = embeddings(spark, rows)
    assert_same_rows(
        nearest_neighbours(corpus_df, corpus_df, block_rows=2),
        list(brute_force_knn(rows, rows)),
    )


def test_duplicate_vectors_break_ties_by_id_and_exclude_self(spark):
    rows = [(n, [1.0, 0.0 if n % 2 else -0.0]) for n in range(40)] + [(40, [2.0, 2.0])]
    corpus_df = embeddings(spark, rows + rows[:3] * 500)
    result_df = nearest_neighbours(corpus_df, corpus_df, count=3)
    assert_same_rows(result_df, list(brute_force_knn(rows, rows, count=3)))


def test_block_size_is_bounded_by_row_and_element_counts(spark):
    def count_blocks(n_rows, dim, **kwargs):
        df = spark.range(n_rows).selectExpr(f"array_repeat(1F, {dim}) AS embedding")
        return neighbours._count_blocks(df, 100_000, **kwargs)

    assert [
        count_blocks(0, 64),
        count_blocks(100_000, 64),
        count_blocks(250_000, 2),
    ] == [1, 1, 3]
    assert count_blocks(10_000, 4096) == 5
    assert [count_blocks(100, 64, wanted=8), count_blocks(100_000, 64, wanted=8)] == [
        1,
        8,
    ]


def test_distance_bounds_hold_and_prune_most_pairs():
    vectors = np.random.default_rng(2).normal(size=(1000, 64))
    block = pa.table({"vec_id": np.arange(1000), "embedding": vectors.tolist()})
    queries = next(neighbours._iter_quantized_tiles(block, 20))
    tile = next(neighbours._iter_quantized_tiles(block, 1000))
    lower, upper = neighbours._distance_bounds(queries, tile)
    exact = np.linalg.norm(vectors[:20, None] - vectors, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    candidates, _ = neighbours._prune_candidates(
        queries, tile, np.full(20, np.inf), count=10
    )
    assert len(candidates) < 0.05 * exact.size


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0])])
    for queries_df, corpus_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert collect_rows(nearest_neighbours(queries_df, corpus_df)) == []
