"""Exact nearest neighbour search using a block matrix join on int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms one group of
bounded size. Within a group, vectors are quantized to int8 and tiled matrix products give
approximate distances. By the triangle inequality, the true distance differs from the approximation
by at most the sum of the two quantization errors. Only pairs that this bound cannot prune are
recomputed in double precision, and heaps track the top k across tiles and then across blocks. The
search therefore has a recall of 1.

Each row is shuffled once per block on the other side, so blocks are as large as task memory allows.
The bound cannot prune identical vectors, but ties are broken by the smaller id, so only the
duplicates with the smallest ids can appear in a result and the rest are dropped up front.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.corpus import materialize_and_free_shuffles
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batches,
    batches_to_rows,
    map_batches,
    ship_package,
    to_spark_schema,
)
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.session import get_shuffle_partitions

_TILE_QUERIES, _TILE_CANDIDATES = 32, 2048
_VALUES_PER_BLOCK = 1 << 23
_VALUES_PER_STEP = 1 << 20
_GROUPS_PER_PARTITION = 4
_EPSILON = 1e-12

_BLOCK_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "scores": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
    }
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, count: int = 10, block_rows: int = 100_000
) -> DataFrame:
    """Return each query's `count` nearest `vectors` as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the Euclidean distance in double
    precision. Ranks start at 1, and ties are broken by the smaller id. Each query is compared with
    every vector of the same dimension except those that share its id. If there are fewer than
    `count` candidates, all of them are returned.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros or have a null
    or non-finite component. Rows that share an id count as one query or one candidate, using the
    minimum distance. Other columns are ignored, and empty input produces empty output.
    """
    ship_package(queries.sparkSession)
    queries_df = materialize_and_free_shuffles(_filter_valid_vectors(queries))
    # Keep `count + 1` duplicates, since one of them may be the query itself.
    candidates_df = materialize_and_free_shuffles(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), count + 1)
    )
    n_query_blocks = _count_blocks(queries_df, block_rows)
    n_groups = _GROUPS_PER_PARTITION * get_shuffle_partitions(queries.sparkSession)
    n_candidate_blocks = _count_blocks(
        candidates_df, block_rows, wanted=n_groups // n_query_blocks
    )

    def assign_block_pairs(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        return df.select(
            "*",
            size("embedding").alias("length"),
            pmod(F.hash("vec_id", "embedding"), lit(n_blocks)).alias(block_col),
            explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(other_col),
        )

    group_keys = ["length", "query_block", "block"]
    left = assign_block_pairs(
        queries_df, "query_block", n_query_blocks, "block", n_candidate_blocks
    ).groupBy(*group_keys)
    right = assign_block_pairs(
        candidates_df, "block", n_candidate_blocks, "query_block", n_query_blocks
    ).groupBy(*group_keys)
    block_top_k_df = left.cogroup(right).applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, count
        ),
        to_spark_schema(_BLOCK_TOP_K_SCHEMA),
    )
    sorted_df = block_top_k_df.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(sorted_df, _merge_block_results, _NEIGHBOURS_SCHEMA, count=count)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return (
        df.filter(is_valid).select(col("vec_id").cast("long"), "embedding").distinct()
    )


def _limit_duplicate_vectors(df: DataFrame, count: int) -> DataFrame:
    """Keep the `count` smallest ids per vector. A leading hash key reduces array comparisons."""
    hashed_df = df.withColumn("hash", xxhash64("embedding"))
    return top_n_per_group(hashed_df, ["hash", "embedding"], ["vec_id"], count).select(
        df.columns
    )


def _count_blocks(df: DataFrame, block_rows: int, wanted: int = 1) -> int:
    """Return a block count that bounds block size, raised up to `wanted` while each fills a tile."""
    n_rows, n_values = df.agg(F.count("*"), F.sum(size("embedding"))).first()
    min_blocks = max(n_rows / block_rows, (n_values or 1) / _VALUES_PER_BLOCK)
    return math.ceil(max(min_blocks, min(wanted, n_rows / _TILE_CANDIDATES)))


class _TopKHeap:
    """Bounded max-heap of the `count` nearest distinct ids seen so far."""

    def __init__(self, count: int):
        self._count = count
        self._heap: list[tuple[float, int]] = []

    @property
    def limit(self) -> float:
        """The maximum distance a new entry may have, or infinity until the heap is full."""
        return -self._heap[0][0] if len(self._heap) == self._count else math.inf

    def offer(self, score: float, vec_id: int) -> None:
        entry, heap = (-score, -vec_id), self._heap
        if len(heap) == self._count and entry <= heap[0]:
            return
        for i, existing in enumerate(heap):
            if existing[1] == entry[1]:
                heap[i] = max(existing, entry)
                heapq.heapify(heap)
                return
        (heapq.heappush if len(heap) < self._count else heapq.heapreplace)(heap, entry)

    def nearest_first(self) -> list[tuple[float, int]]:
        return sorted((-score, -vec_id) for score, vec_id in self._heap)


class _QuantizedTile(NamedTuple):
    """Vectors and their int8 `codes`. `scales * codes` is within `errors` of each exact vector."""

    ids: np.ndarray
    repeated_ids: int
    exact: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    squares: np.ndarray


def _iter_quantized_tiles(block: pa.Table, tile_size: int) -> Iterator[_QuantizedTile]:
    for start in range(0, len(block), tile_size):
        rows = block.slice(start, tile_size)
        exact = (
            pc.list_flatten(rows["embedding"])
            .to_numpy()
            .astype(float)
            .reshape(len(rows), -1)
        )
        scales = np.maximum(np.abs(exact).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(exact / scales[:, None]).astype(np.int8)
        dequantized = codes * scales[:, None]
        errors = np.linalg.norm(exact - dequantized, axis=1)
        squared_norms = np.square(dequantized).sum(axis=1)
        ids = rows["vec_id"].to_numpy()
        yield _QuantizedTile(
            ids,
            len(ids) - len(np.unique(ids)),
            exact,
            codes,
            scales,
            errors,
            squared_norms,
        )


def _distance_bounds(
    queries: _QuantizedTile, candidates: _QuantizedTile
) -> tuple[np.ndarray, np.ndarray]:
    # BLAS has no int8 matrix multiply, but floats represent these integer sums exactly.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    sq_distances = dot_products * (-2 * queries.scales[:, None])
    sq_distances *= candidates.scales
    sq_distances += queries.squares[:, None]
    sq_distances += candidates.squares
    distances = np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances)
    query_margins, margins = (
        t.errors + np.sqrt(_EPSILON * t.squares) for t in (queries, candidates)
    )
    margins = query_margins[:, None] + margins
    return distances - margins, np.add(distances, margins, out=margins)


def _prune_candidates(
    queries: _QuantizedTile,
    candidates: _QuantizedTile,
    max_distances: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the pairs that may be in the top k, given each query's distance limit."""
    lower, upper = _distance_bounds(queries, candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    upper[is_self_match] = np.inf
    keep_mask = ~(is_self_match | (lower > max_distances[:, None]))
    k = count + candidates.repeated_ids
    rows_to_prune = np.flatnonzero(np.count_nonzero(keep_mask, axis=1) > k)
    if len(rows_to_prune):
        kth_upper = np.partition(upper[rows_to_prune], k - 1, axis=1)[:, k - 1]
        keep_mask[rows_to_prune] &= ~(lower[rows_to_prune] > kth_upper[:, None])
    return np.divmod(np.flatnonzero(keep_mask), len(candidates.ids))


def _search_block(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    batches = rows_to_batches(
        _nearest_in_block(queries, candidates, count), _BLOCK_TOP_K_SCHEMA
    )
    return pa.Table.from_batches(batches, _BLOCK_TOP_K_SCHEMA)


def _nearest_in_block(
    queries: pa.Table, candidates: pa.Table, count: int
) -> Iterator[tuple]:
    candidate_tiles = list(_iter_quantized_tiles(candidates, _TILE_CANDIDATES))
    for query_tile in _iter_quantized_tiles(queries, _TILE_QUERIES):
        heaps = [_TopKHeap(count) for _ in query_tile.ids]
        for tile in candidate_tiles:
            rows, columns = _prune_candidates(
                query_tile, tile, np.array([h.limit for h in heaps]), count
            )
            step = max(1, _VALUES_PER_STEP // tile.exact.shape[1])
            for start in range(0, len(rows), step):
                query_idx = rows[start : start + step]
                candidate_idx = columns[start : start + step]
                sq_diffs = np.square(
                    query_tile.exact[query_idx] - tile.exact[candidate_idx]
                )
                scores = np.sqrt(np.cumsum(sq_diffs, axis=1)[:, -1])
                for i, *entry in zip(
                    query_idx.tolist(),
                    scores.tolist(),
                    tile.ids[candidate_idx].tolist(),
                ):
                    heaps[i].offer(*entry)
        results = zip(query_tile.ids.tolist(), (heap.nearest_first() for heap in heaps))
        yield from (
            (query_id, *zip(*nearest)) for query_id, nearest in results if nearest
        )


def _merge_block_results(batches: Batches, count: int) -> Batches:
    def iter_ranked_rows() -> Iterator[tuple[int, int, int, float]]:
        for query_id, rows in groupby(batches_to_rows(batches), lambda row: row[0]):
            top_k = _TopKHeap(count)
            for _, scores, vec_ids in rows:
                for entry in zip(scores, vec_ids):
                    top_k.offer(*entry)
            for rank, (score, vec_id) in enumerate(top_k.nearest_first(), 1):
                yield query_id, rank, vec_id, score

    return rows_to_batches(iter_ranked_rows(), _NEIGHBOURS_SCHEMA)
