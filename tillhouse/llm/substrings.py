"""Remove repeated passages using prefix-partitioned suffix trees.

Variable-length prefixes partition the corpus's suffixes into groups that fit in memory, and each
group builds its own suffix tree top-down (Mansour et al., "ERA", 2011). Suffixes under an internal
node at least one window deep mark the start of a repeat, and overlapping repeats are merged into
maximal ones. The trees compare actual words rather than hashes.

A suffix's partition prefix starts at its anchor: the position of the n-gram with the smallest hash
in its first window (Roberts et al., "minimizers", 2004). Suffixes with equal windows have equal
anchors and so end up in the same tree. Adjacent suffixes usually share an anchor too and are
shuffled as one text segment, so the shuffle is about three times the corpus size rather than one
window per word.

To limit skew, a hot prefix is extended one word at a time, and finally to the full window. A full
window that is still hot is treated as a repeat directly, identified by its 64-bit fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, octet_length

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from tillhouse.llm.corpus import select_keyed_texts, materialize_and_free_shuffles
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    Batches,
    rows_to_batches,
    batches_to_rows,
    make_list_array,
    map_batches,
    slices,
    to_spark_schema,
)
from tillhouse.llm.words import TokenizedTexts
from tillhouse.session import get_shuffle_partitions

_ANCHOR_WORDS = 4
_SEGMENT_OVERLAP = 3
_PREFIXES_PER_GROUP = 2
_MAX_HOT_PREFIXES = 20_000_000
_POSITION_MASK = np.uint64(2**32 - 1)

_PREFIX_LOADS_SCHEMA = pa.schema(
    {"prefix": pa.int64(), "bytes": pa.int64(), "uses": pa.int64()}
)
_SEGMENTS_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "keys": pa.list_(pa.string()),
        "starts": pa.list_(pa.int32()),
        "suffixes": pa.list_(pa.int32()),
        "packed_text": pa.binary(),
    }
)
_REPEATS_SCHEMA = pa.schema(
    {"key": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class _PartitionPlan:
    window: int
    groups: int
    crowded: Broadcast


def remove_repeats(
    docs: DataFrame, window: int = 35, group_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    For each row, returns `doc_id`, `n_words`, `n_removed`, the maximal `repeats` as half-open
    ranges of word indices, and the remaining words joined by single spaces as `text`. All
    occurrences are removed, including repeats within one document. Words are split on ASCII
    whitespace and compared without normalization. `group_bytes` is the target text size per suffix
    tree and does not affect the result.

    A null text has no words, and a text shorter than `window` keeps all of its words. Duplicate
    rows count as repeats of each other. Null ids are kept, other columns are ignored, and empty
    input produces empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts_df = select_keyed_texts(docs)
    plan = _plan_partitions(texts_df.select("text"), window, group_bytes)
    segments_df = map_batches(
        texts_df.drop("doc_id"), _partition_suffixes, _SEGMENTS_SCHEMA, plan=plan
    )
    repeats_df = segments_df.groupBy("group").applyInArrow(
        lambda group: _find_repeats_in_group(group, window),
        to_spark_schema(_REPEATS_SCHEMA),
    )
    spans_df = materialize_and_free_shuffles(
        repeats_df.groupBy("key").agg(collect_set(array("start", "end")).alias("s"))
    )
    joined_df = texts_df.join(spans_df, "key", "left").select(
        "doc_id", "s", col("text").cast("binary")
    )
    return map_batches(joined_df, _remove_repeated_spans, _CLEANED_SCHEMA)


def _plan_partitions(
    texts_df: DataFrame, window: int, group_bytes: int
) -> _PartitionPlan:
    """Choose the number of groups and find the hot prefixes that would overload a group."""
    spark = texts_df.sparkSession
    corpus_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    shuffle_bytes = _SEGMENT_OVERLAP * corpus_bytes
    n_groups = max(
        2 * get_shuffle_partitions(spark), math.ceil(shuffle_bytes / group_bytes)
    )
    byte_limit = shuffle_bytes / n_groups / _PREFIXES_PER_GROUP
    # A prefix's unreported load totals at most half the limit, so no hot prefix is missed.
    loads_df = map_batches(
        texts_df,
        _estimate_prefix_loads,
        _PREFIX_LOADS_SCHEMA,
        window=window,
        quiet_share=byte_limit / 2 / corpus_bytes,
    )
    hot_prefixes_df = materialize_and_free_shuffles(
        loads_df.groupBy("prefix")
        .agg(F.sum("bytes").alias("bytes"), F.sum("uses").alias("uses"))
        .filter((col("bytes") > byte_limit / 2) & (col("uses") > 1))
    )
    # Cap the list because it is broadcast. Omitting a hot prefix only makes its group larger.
    while hot_prefixes_df.count() > _MAX_HOT_PREFIXES:
        hot_prefixes_df = hot_prefixes_df.filter(col("bytes") > byte_limit)
        byte_limit = 2 * byte_limit
    hot_prefixes = (
        hot_prefixes_df.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )
    return _PartitionPlan(
        window, n_groups, spark.sparkContext.broadcast(np.sort(hot_prefixes))
    )


def _get_anchor_length(window: int) -> int:
    return min(_ANCHOR_WORDS, window - 1)


def _find_anchored_suffixes(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of suffixes with at least `window` words, and their anchor positions."""
    anchor_length = _get_anchor_length(window)
    positions = np.arange(len(words), dtype=np.uint64)
    minimizers = mix64(words.fingerprints(anchor_length)) & ~_POSITION_MASK | positions
    n_covered = 1
    n_candidates = window - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers, np.roll(minimizers, -step))
        n_covered += step
    suffixes = np.flatnonzero(words.remaining >= window)
    return suffixes, (minimizers[suffixes] & _POSITION_MASK).view(np.int64)


def _estimate_prefix_loads(
    batches: Batches, window: int, quiet_share: float
) -> Batches:
    """Estimate shuffle bytes per prefix, emitting only loads above `quiet_share` of the batch."""
    anchor_length = _get_anchor_length(window)
    for batch in slices(batches):
        words = TokenizedTexts(batch["text"])
        suffixes, anchors = _find_anchored_suffixes(words, window)
        starts, ends = words.starts[suffixes], words.ends[suffixes + window - 1]
        run_offsets = find_run_offsets(
            words.fingerprints(anchor_length)[anchors],
            suffixes - np.arange(len(suffixes)),
        )
        first, last = run_offsets[:-1], run_offsets[1:] - 1
        prefix_levels = [(words.fingerprints(window)[suffixes], ends - starts)] + [
            (words.fingerprints(length)[anchors[first]], ends[last] - starts[first])
            for length in range(1, anchor_length + 1)
        ]
        for prefixes, sizes in prefix_levels:
            order = np.argsort(prefixes)
            offsets = find_run_offsets(prefixes[order])
            loads = np.diff(lengths_to_offsets(sizes[order])[offsets])
            heavy_idx = np.flatnonzero(loads > quiet_share * len(words.raw))
            heavy_prefixes = prefixes[order[offsets[heavy_idx]]].view(np.int64)
            yield pa.record_batch(
                [heavy_prefixes, loads[heavy_idx], np.diff(offsets)[heavy_idx]],
                schema=_PREFIX_LOADS_SCHEMA,
            )


def _assign_suffix_groups(
    words: TokenizedTexts, plan: _PartitionPlan
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes and their group ids, using -1 where even the full window is hot."""
    suffixes, anchors = _find_anchored_suffixes(words, plan.window)
    hot_prefixes = plan.crowded.value
    group_ids = np.empty(len(suffixes), np.int64)
    pending = np.arange(len(suffixes))
    anchor_levels = [
        (length, anchors) for length in range(1, _get_anchor_length(plan.window) + 1)
    ]
    for length, prefix_starts in [*anchor_levels, (plan.window, suffixes)]:
        if len(pending):
            prefixes = words.fingerprints(length)[prefix_starts[pending]]
            group_ids[pending] = prefixes % np.uint64(plan.groups)
            is_hot = hot_prefixes.searchsorted(
                prefixes, "right"
            ) > hot_prefixes.searchsorted(prefixes)
            pending = pending[is_hot]
    group_ids[pending] = -1
    return suffixes, group_ids


def _partition_suffixes(batches: Batches, plan: _PartitionPlan) -> Batches:
    """Pack each batch's segments of consecutive suffixes into one row per group."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in slices(batches, limit=2 * SLICE_BYTES):
        words = TokenizedTexts(batch["text"])
        suffixes, group_ids = _assign_suffix_groups(words, plan)
        run_offsets = find_run_offsets(group_ids, suffixes - np.arange(len(suffixes)))
        order = np.argsort(group_ids[run_offsets[:-1]], kind="stable")
        first_suffixes = suffixes[run_offsets[order]]
        counts = np.diff(run_offsets)[order]
        group_ids = group_ids[run_offsets[order]]
        starts, ends = (
            words.starts[first_suffixes],
            words.ends[first_suffixes + counts + plan.window - 2],
        )
        segments = [
            words.raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        offsets, doc_idx = find_run_offsets(group_ids), words.text_of(first_suffixes)
        target_groups = group_ids[offsets[:-1]]
        columns = [
            np.where(target_groups < 0, len(words.raw) % plan.groups, target_groups),
            make_list_array(offsets, batch["key"].take(doc_idx)),
            make_list_array(
                offsets, (first_suffixes - words.bounds[doc_idx]).astype(np.int32)
            ),
            make_list_array(offsets, counts.astype(np.int32)),
            [
                (
                    None
                    if group_id < 0
                    else compressor.compress(b" ".join(segments[start:stop]))
                )
                for group_id, start, stop in zip(target_groups, offsets, offsets[1:])
            ],
        ]
        yield pa.record_batch(columns, schema=_SEGMENTS_SCHEMA)


def find_repeated_suffixes(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Build the suffix tree down to `depth` and return the suffixes still under an internal node.

    The tree is built one level at a time: each node's suffixes are split among its children by
    their next symbol, and a child with a single suffix is a leaf. Only the deepest level is kept.
    """
    alphabet_size = int(symbols.max(initial=0)) + 1
    nodes = np.zeros(len(suffixes), np.int64)
    for level in range(depth):
        edges = nodes * alphabet_size + symbols[suffixes + level]
        # Near the root almost every node branches; at deeper levels the edges are nearly sorted.
        order = np.argsort(edges, kind="quicksort" if level < 3 else "stable")
        sizes = np.diff(find_run_offsets(edges[order]))
        is_internal = sizes > 1
        suffixes = suffixes[order[np.repeat(is_internal, sizes)]]
        nodes = np.repeat(np.flatnonzero(is_internal), sizes[is_internal])
    return np.sort(suffixes)


def _find_repeats_in_group(group: pa.Table, window: int) -> pa.Table:
    def flatten_segments(
        table: pa.Table,
    ) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
        keys, starts, counts = (
            pc.list_flatten(table[name]) for name in ("keys", "starts", "suffixes")
        )
        return (
            keys,
            starts.to_numpy().astype(np.int64),
            counts.to_numpy().astype(np.int64),
        )

    keys, starts, counts = flatten_segments(
        group.filter(group["packed_text"].is_null())
    )
    hot_repeats = pa.table(
        [keys, starts, starts + counts + window - 1], schema=_REPEATS_SCHEMA
    )

    group = group.drop_null()
    keys, starts, counts = flatten_segments(group)
    decompressor = zstandard.ZstdDecompressor()
    texts = [
        decompressor.decompress(compressed)
        for compressed in group["packed_text"].to_pylist()
    ]
    segment_offsets = lengths_to_offsets(counts + window - 1)[:-1]
    symbols = TokenizedTexts(pa.array(texts, pa.large_binary())).ids
    repeated_suffixes = find_repeated_suffixes(
        symbols, concat_ranges(segment_offsets, counts), window
    )

    run_offsets = find_run_offsets(
        repeated_suffixes - np.arange(len(repeated_suffixes))
    )
    first_suffixes = repeated_suffixes[run_offsets[:-1]]
    segment_idx = np.searchsorted(segment_offsets, first_suffixes, "right") - 1
    repeat_starts = starts[segment_idx] + first_suffixes - segment_offsets[segment_idx]
    columns = [
        keys.take(segment_idx),
        repeat_starts,
        repeat_starts + np.diff(run_offsets) + window - 1,
    ]
    return pa.concat_tables(
        [hot_repeats, pa.table(columns, schema=_REPEATS_SCHEMA)]
    ).combine_chunks()


def _remove_repeated_spans(batches: Batches) -> Batches:
    def iter_cleaned_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, spans, text in batches_to_rows([batch]):
            words = (text or b"").split()
            kept_words = []
            repeats = []
            max_end = 0
            for start, end in sorted(spans or ()):
                if repeats and start <= max_end:
                    start = repeats.pop()[0]
                kept_words += words[max_end:start]
                max_end = max(max_end, end)
                repeats.append((start, max_end))
            kept_words += words[max_end:]
            yield doc_id, len(words), len(words) - len(kept_words), repeats, b" ".join(
                kept_words
            )

    for batch in slices(batches):
        yield from rows_to_batches(iter_cleaned_rows(batch), _CLEANED_SCHEMA)
