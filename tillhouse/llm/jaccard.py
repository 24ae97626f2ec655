"""Jaccard similarity self-join on word shingles, with prefix filtering under multiple orderings.

Two sets that meet the threshold share a prefix token under every global token ordering, so a pair
is verified only if its prefixes overlap under each of several orderings (Rong et al., "Efficient
and scalable processing of string similarity join", 2013). The filter has no false negatives.

1. Documents with identical shingle sets are deduplicated, so exact copies add no further work.
2. The first ordering puts rare shingles first and generates the candidates: sets of similar size
   that share a prefix token. Sets with no shared prefix token are pruned here.
3. Candidate groups are split into tiles of bounded size. Each tile applies the prefix filter under
   the first ordering and the others, which are random permutations, then verifies remaining pairs.

Shingles are compared by 64-bit fingerprints. Tokenization lowercases A-Z and splits on ASCII
whitespace. A text shorter than the shingle size forms a single shingle. A text that is null or has
no words has an empty set and never matches. Repeated rows are treated as duplicates. Rows with a
null id are matched, but a null id is never chosen to label a component. Columns other than `doc_id`
and `text` are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sorted_distinct,
)
from tillhouse.llm.corpus import (
    select_keyed_texts,
    row_key,
    materialize_and_free_shuffles,
)
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batches,
    batches_to_rows,
    make_list_array,
    map_batches,
    slices,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.sources.scratch import materialize_result

_MAX_TOKEN = 2**63 - 1
_PREFIX_MARGIN_RATIO = 0.15
_SMALL_BLOCKS_PER_BLOCK = 10

_SKETCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.string(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "surplus": pa.int32(),
        "tokens": pa.list_(pa.int64()),
    }
)
_LINKS_SCHEMA = pa.schema({"leader": pa.int64(), "a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity criteria and join tuning. The last three fields only affect performance."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_sets: int = 250
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def band_width(self) -> int:
        """Width of the token value range expected to contain a set's prefix, plus a margin."""
        return min(
            _MAX_TOKEN, int((1 - self.threshold + _PREFIX_MARGIN_RATIO) * _MAX_TOKEN)
        )

    def prefix_length(self, size: int) -> int:
        numerator, denominator = self.ratio
        return min(size, size * (denominator - numerator) // denominator + 1)

    def reached(self, overlap: np.ndarray, combined_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.ratio
        return denominator * overlap >= numerator * (combined_size - overlap)


def jaccard_components(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id)."""
    return _compute_components(docs, rule).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns."""
    representative_keys = (
        _compute_components(docs, rule)
        .filter(col("key") == col("kept_key"))
        .select("key")
    )
    rows = docs.select(row_key().alias("key"), struct("*").alias("row")).join(
        representative_keys, "key", "semi"
    )
    return top_n_per_group(
        rows, ["key"], [F.hash(col("row").cast("string"))], 1
    ).select("row.*")


def jaccard_links(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Each set is identified by `class_id`, the smallest `doc_id` with that set. Each link pairs a
    `class_id` with a larger `other_id`. The mapping has `doc_id` and `class_id` for every row that
    contains at least one word.
    """
    sketches, sets = _deduplicate_shingle_sets(docs, rule)
    members = _build_candidate_groups(docs, sets, rule).withColumn(
        "settled", lit(False)
    )
    links = (
        _verify_tiles(_replicate_to_tiles(members), rule, spanning=False)
        .select("a", "b")
        .distinct()
    )
    for endpoint in ("a", "b"):
        endpoint_ids = sets.select(
            col("set_id").alias(endpoint), col("first.doc_id").alias(f"{endpoint}_id")
        )
        links = skew_join(links, endpoint_ids, endpoint)
    class_ids = sets.select("digest", col("first.doc_id").alias("class_id"))
    return (
        links.select(least("a_id", "b_id"), greatest("a_id", "b_id")).toDF(
            "class_id", "other_id"
        ),
        sketches.join(class_ids, "digest").select("doc_id", "class_id"),
    )


def _compute_components(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    def compute() -> DataFrame:
        sketches, sets = _deduplicate_shingle_sets(docs, rule)
        components = connected_components(
            _find_spanning_links(_build_candidate_groups(docs, sets, rule), rule)
        )
        set_components = materialize_and_free_shuffles(
            sets.join(components.toDF("set_id", "component"), "set_id", "left").select(
                "digest", "first", coalesce("component", "set_id").alias("component")
            )
        )
        representatives = set_components.groupBy("component").agg(
            F.min("first").alias("head")
        )
        set_representatives = skew_join(
            set_components, representatives, "component"
        ).select("digest", "head")
        return sketches.join(set_representatives, "digest", "left").select(
            "doc_id",
            "key",
            "n_shingles",
            coalesce("head.doc_id", "doc_id").alias("component_id"),
            coalesce("head.key", "key").alias("kept_key"),
        )

    return materialize_result(docs.sparkSession, compute)


def _deduplicate_shingle_sets(
    docs: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per document, and one per distinct non-empty set with a `set_id`."""
    sketches = materialize_and_free_shuffles(
        map_batches(
            select_keyed_texts(docs), _build_sketches, _SKETCHES_SCHEMA, rule=rule
        )
    )
    first_doc = F.min(struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    sketch_columns = [
        first(name).alias(name) for name in ("n_shingles", "surplus", "tokens")
    ]
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"), *sketch_columns)
    )
    return sketches, materialize_and_free_shuffles(
        sets.withColumn("set_id", monotonically_increasing_id())
    )


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts, lower=True)
    sets = []
    for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
        effective_size = min(shingle_size, n_words) or 1
        shingles = words.fingerprints(effective_size)[
            start : start + n_words - effective_size + 1
        ]
        sets.append(sorted_distinct(shingles.view(np.int64) & _MAX_TOKEN))
    return sets


def _build_sketches(batches: Batches, rule: SimilarityRule) -> Batches:
    """Sketch each shingle set, keeping only the token bands that overlap its prefix."""
    for batch in slices(batches):
        sets = _build_shingle_sets(batch["text"], rule.shingle_words)
        sketches, surplus = [], []
        for tokens in sets:
            prefix_length = rule.prefix_length(len(tokens))
            bands = tokens // rule.band_width
            sketches.append(
                tokens[bands <= bands[prefix_length - 1]] if prefix_length else tokens
            )
            surplus.append(len(sketches[-1]) - prefix_length)
        columns = [
            batch["doc_id"],
            batch["key"],
            [len(tokens) for tokens in sets],
            [xxh3_128_digest(tokens) for tokens in sets],
            surplus,
            make_list_array(
                lengths_to_offsets([len(sketch) for sketch in sketches]),
                np.concatenate(sketches),
            ),
        ]
        yield pa.record_batch(columns, schema=_SKETCHES_SCHEMA)


def _find_shared_prefixes(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return prefix tokens under the first ordering, excluding tokens unique to one set.

    Tokens are ordered by value band, then by the number of sketches that contain them, then by
    value. Ordering by band first means that most of a set's tokens never need to be counted.
    """

    def get_band(token_expr: str) -> Column:
        return expr(f"{token_expr} div {rule.band_width}")

    sketch_tokens = sets.withColumn(
        "last_band", get_band("element_at(tokens, -1)")
    ).select("set_id", "surplus", "last_band", explode("tokens").alias("token"))
    shared_tokens = materialize_and_free_shuffles(
        sketch_tokens.groupBy("token").count().filter("count > 1")
    )
    band_surplus = when(
        get_band("token") == col("last_band"), col("surplus")
    ).otherwise(0)
    reverse_order = Window.partitionBy("set_id").orderBy(
        *map(desc, ["surplus", "count", "token"])
    )
    return (
        sketch_tokens.select("set_id", "token", band_surplus.alias("surplus"))
        .join(shared_tokens, "token")
        .withColumn("from_end", row_number().over(reverse_order))
        .filter("from_end > surplus")
        .join(sets.select("set_id", "n_shingles", "first.key"), "set_id")
        .select("set_id", "n_shingles", "key", "token")
    )


def _build_candidate_groups(
    docs: DataFrame, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Group sets that share a prefix token, and attach each set's text.

    A bucket covers one token and two adjacent size classes. Buckets with the same smallest `set_id`
    (their `leader`) form one group, so near-duplicates are shuffled a few times rather than once
    per token.
    """
    size_class = floor(log("n_shingles") / math.log(1.01 / rule.threshold))
    postings = materialize_and_free_shuffles(_find_shared_prefixes(sets, rule)).select(
        "*",
        posexplode(array(size_class, size_class + 1)).alias("visiting", "size_class"),
    )
    buckets = (
        postings.groupBy("token", "size_class")
        .agg(
            F.min("set_id").alias("leader"),
            count("*").alias("n"),
            F.sum("visiting").alias("v"),
        )
        .filter("n > 1 AND v < n")
        .drop("n", "v")
    )
    load = greatest(col("n_shingles") / rule.block_shingles, lit(1 / rule.block_sets))
    members = (
        skew_join(postings, buckets, ["token", "size_class"])
        .groupBy("leader", "set_id", "key", least(load, lit(1.0)).alias("load"))
        .agg(collect_set("token").alias("prefix"))
    )
    texts = select_keyed_texts(docs).select("key", "text").dropDuplicates(["key"])
    return materialize_and_free_shuffles(members.join(texts, "key").drop("key"))


def _find_spanning_links(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return links that produce the same connected components as the full similarity graph.

    Sets are first compared with their group's leader, in small blocks since only the leader is
    replicated. Sets connected to the leader are marked `settled` and need no further comparison
    with each other, so a large group of near-duplicates takes linear time. The remaining sets are
    then compared with every block.
    """
    n_small_blocks = ceil(F.sum("load") * _SMALL_BLOCKS_PER_BLOCK).alias("blocks")
    multi_block_groups = materialize_and_free_shuffles(
        members.groupBy("leader").agg(n_small_blocks).filter("blocks > 1")
    )
    is_leader = col("set_id") == col("leader")
    n_blocks = coalesce("blocks", lit(1))
    assigned_blocks = when(is_leader, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_assign_block(n_blocks))
    )
    leader_tiles = (
        members.join(multi_block_groups, "leader", "left")
        .withColumn("block", explode(assigned_blocks))
        .withColumns({"row": col("block"), "column": col("block")})
    )
    links = materialize_and_free_shuffles(
        _verify_tiles(leader_tiles, rule, spanning=True)
    )
    if not multi_block_groups.isEmpty():
        leader_links = links.filter("a = leader").select(
            "leader", col("b").alias("set_id"), "a"
        )
        multi_block_members = members.join(multi_block_groups, "leader", "semi").join(
            leader_links, ["leader", "set_id"], "left"
        )
        tiles = _replicate_to_tiles(
            multi_block_members.withColumn("settled", is_leader | col("a").isNotNull())
        )
        links = links.union(
            materialize_and_free_shuffles(_verify_tiles(tiles, rule, spanning=True))
        )
    return links.select("a", "b")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile for its block, skipping pairs of settled blocks."""
    is_settled = col("settled")
    block = col("block")
    n_open = col("n_open")
    n_settled = col("n_settled")
    block_counts = members.groupBy("leader").agg(
        _count_required_blocks(~is_settled).alias("n_open"),
        _count_required_blocks(is_settled).alias("n_settled"),
    )
    n_paired_blocks = when(is_settled, n_open).otherwise(n_open + n_settled)
    assigned_block = when(is_settled, n_open + _assign_block(n_settled)).otherwise(
        _assign_block(n_open)
    )
    return (
        members.join(
            materialize_and_free_shuffles(block_counts.filter(n_open > 0)), "leader"
        )
        .withColumn("block", assigned_block)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns({"row": least(block, "other"), "column": greatest(block, "other")})
    )


def _count_required_blocks(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("load")).otherwise(0)))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("set_id"), n_blocks)


class _TileMember(NamedTuple):
    leader: int
    row: int
    column: int
    set_id: int
    block: int
    prefix: list[int]
    shingles: np.ndarray


def _verify_tiles(tiles: DataFrame, rule: SimilarityRule, spanning: bool) -> DataFrame:
    tile_keys = ["leader", "row", "column"]
    partitioned = tiles.select(*_TileMember._fields[:-1], "text").repartition(
        *tile_keys
    )
    sorted_rows = partitioned.sortWithinPartitions(*tile_keys, "set_id")
    return map_batches(
        sorted_rows, _link_tiles, _LINKS_SCHEMA, rule=rule, spanning=spanning
    )


def _link_tiles(batches: Batches, rule: SimilarityRule, spanning: bool) -> Batches:
    def iter_members() -> Iterator[_TileMember]:
        for batch in slices(batches):
            sets = _build_shingle_sets(batch["text"], rule.shingle_words)
            for row, shingles in zip(
                batches_to_rows([batch.drop_columns("text")]), sets
            ):
                yield _TileMember(*row, shingles)

    def iter_links() -> Iterator[tuple[int, int, int]]:
        for (leader, *_), rows in groupby(iter_members(), lambda member: member[:3]):
            tile = list(rows)
            for a, b in _find_tile_links(tile, rule, spanning):
                yield leader, tile[a].set_id, tile[b].set_id

    return rows_to_batches(iter_links(), _LINKS_SCHEMA)


def _find_candidate_pairs(tile: list[_TileMember], rule: SimilarityRule) -> np.ndarray:
    """Return a boolean matrix of the pairs that share a prefix token under every ordering."""
    candidates = _build_token_overlap_matrix([member.prefix for member in tile])
    for seed in range(1, rule.orders):
        permuted_sets = (
            np.sort(mix64(m.shingles.view(np.uint64) + np.uint64(seed))) for m in tile
        )
        candidates &= _build_token_overlap_matrix(
            [s[: rule.prefix_length(len(s))].tolist() for s in permuted_sets]
        )
    if tile[0].row != tile[0].column:
        blocks = np.array([member.block for member in tile])
        candidates &= blocks[:, None] != blocks
    return candidates


def _build_token_overlap_matrix(prefixes: Sequence[list[int]]) -> np.ndarray:
    inverted_index: dict[int, int] = {}
    rows = []
    for index, prefix in enumerate(prefixes):
        overlap_mask, member_bit = 0, 1 << index
        for token in prefix:
            token_mask = inverted_index.get(token, 0)
            overlap_mask |= token_mask
            inverted_index[token] = token_mask | member_bit
        rows.append(overlap_mask.to_bytes(len(prefixes) // 8 + 1, "little"))
    bits = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
    return np.unpackbits(bits, axis=1, count=len(rows), bitorder="little").view(bool)


def _find_tile_links(
    tile: list[_TileMember], rule: SimilarityRule, spanning: bool
) -> list[tuple[int, int]]:
    """Verify a tile's candidate pairs and return the links as pairs of member indices.

    If `spanning` is true, link each member only to the root (smallest index) of its component.
    """
    candidates = _find_candidate_pairs(tile, rule)
    if not candidates.any():
        return []
    sizes = np.array([len(member.shingles) for member in tile])
    offsets = lengths_to_offsets(sizes)
    _, token_ids, token_counts = np.unique(
        np.concatenate([m.shingles for m in tile]),
        return_inverse=True,
        return_counts=True,
    )
    n_shared = np.add.reduceat(token_counts[token_ids] > 1, offsets[:-1])
    candidates &= rule.reached(
        np.minimum(n_shared[:, None], n_shared), sizes[:, None] + sizes
    )

    def filter_similar(index: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return others
        has_token = np.zeros(len(token_counts), bool)
        has_token[token_ids[offsets[index] : offsets[index + 1]]] = True
        token_matches = has_token[
            token_ids[concat_ranges(offsets[others], sizes[others])]
        ]
        overlaps = np.add.reduceat(
            token_matches, lengths_to_offsets(sizes[others])[:-1]
        )
        return others[rule.reached(overlaps, sizes[index] + sizes[others])]

    candidate_indices = [np.flatnonzero(row) for row in candidates]
    if not spanning:
        return [
            (a, b)
            for b, others in enumerate(candidate_indices)
            for a in filter_similar(b, others)
        ]
    roots = np.arange(len(tile))
    for index, others in enumerate(candidate_indices):
        # Check roots first, which usually avoids verifying the rest of their components.
        for subset in (
            others[roots[others] == others],
            others[roots[others] != others],
        ):
            roots_to_merge = roots[
                [index, *filter_similar(index, subset[roots[subset] != roots[index]])]
            ]
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return [(root, index) for index, root in enumerate(roots) if root != index]
