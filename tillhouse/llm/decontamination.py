"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles at known offsets. A document span that contains
enough of them must contain one of the window's rarest shingles, called its prefix (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008). The algorithm has four steps:

1. Count the benchmark's shingles across all documents and sort them by ascending frequency.
2. Join document shingles to the windows' prefix tokens.
3. Apply length and positional filters to discard matches where the window cannot fit.
4. Verify each remaining candidate span by comparing its words with the window's words.

The benchmark can be arbitrarily large. Only a fixed-size bitmap is broadcast, which filters out
nearly all document shingles before the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
)

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.corpus import (
    select_keyed_texts,
    row_key,
    materialize_and_free_shuffles,
)
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batches,
    make_list_array,
    map_batches,
    slices,
)
from tillhouse.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize_result

_WINDOWS_SCHEMA = pa.schema(
    {
        "item_id": pa.string(),
        "window": pa.string(),
        "length": pa.int32(),
        "shingle_words": pa.int32(),
        "tokens": pa.list_(pa.int64()),
    }
)
_TOKEN_COUNTS_SCHEMA = pa.schema({"token": pa.int64(), "uses": pa.int64()})
_PROBE_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "position": pa.int64(),
        "context_start": pa.int64(),
        "context": pa.string(),
    }
)
_DOC_PROBES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.string(),
        "n_words": pa.int64(),
        "probes": pa.list_(_PROBE_TYPE),
    }
)


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a benchmark window in a document.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It
    matches where a document contains at least the `containment` fraction of its shingles at the
    same relative offsets; 1 requires an exact match. `filter_bits` only affects performance.
    """

    window_words: int = 10
    containment: float = 1.0
    shingle_words: int = 3
    filter_bits: int = 2**26

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the containment must be in (0, 1]"
            )
        if self.filter_bits < 64 or self.filter_bits.bit_count() != 1:
            raise ValueError("filter_bits must be a power of two, at least 64")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Report the windows of `benchmark` (`item_id`, `text`) that occur in each row of `docs`.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a match), `item_ids` (sorted as strings),
    `spans` (end-exclusive word ranges) and `contaminated`. Tokenization lowercases A-Z and splits
    on every non-alphanumeric ASCII character.

    Null text is treated as empty in both tables. Items with a null id can match but are omitted
    from `item_ids`, and duplicate item ids are listed once. Duplicate documents and documents with
    null ids each produce an output row. Other columns are ignored. An empty benchmark produces no
    matches, and empty `docs` produces an empty result.
    """
    return _build_contamination_report(docs, benchmark, rule).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that contain a benchmark window, preserving all input columns."""
    contaminated_keys = materialize_result(
        docs.sparkSession,
        lambda: _build_contamination_report(docs, benchmark, rule)
        .filter("contaminated")
        .select("key")
        .distinct(),
    )
    keyed_rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_rows.join(contaminated_keys, "key", "anti").select("row.*")


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    texts = select_keyed_texts(docs)
    items = benchmark.select(col("item_id").cast("string"), "text")
    windows = materialize_and_free_shuffles(
        map_batches(items, _extract_windows, _WINDOWS_SCHEMA, rule=rule)
    )
    shingle_sizes = windows.agg(collect_set("shingle_words")).first()[0] or [
        rule.shingle_words
    ]
    prefixes = materialize_and_free_shuffles(
        _select_prefix_tokens(windows, texts, shingle_sizes, rule)
    )
    prefix_filter = _TokenFilter.of(prefixes, shingle_sizes, rule)
    doc_probes = materialize_and_free_shuffles(
        map_batches(
            texts,
            _extract_probes,
            _DOC_PROBES_SCHEMA,
            wanted=prefix_filter,
            reach=rule.window_words,
        )
    )
    matches = materialize_and_free_shuffles(_find_occurrences(doc_probes, prefixes))

    spans = matches.groupBy("key").agg(sort_array(collect_set("span")).alias("spans"))
    matched_items = (
        skew_join(matches.select("key", "window").distinct(), windows, "window")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    report = doc_probes.join(spans, "key", "left").join(matched_items, "key", "left")
    report = report.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )
    return report.select(
        "doc_id",
        "key",
        "n_words",
        _count_covered_positions(col("spans")).alias("n_hit"),
        "item_ids",
        "spans",
        (F.size("spans") > 0).alias("contaminated"),
    )


def _select_prefix_tokens(
    windows: DataFrame, texts: DataFrame, shingle_sizes: list[int], rule: OverlapRule
) -> DataFrame:
    """Select enough of each distinct window's rarest shingles that any match must contain one."""
    n_shingles = F.size("tokens")
    min_overlap = greatest(ceil(n_shingles * rule.containment - 1e-9), lit(1))
    shingles = windows.dropDuplicates(["window"]).select(
        "window",
        "length",
        "shingle_words",
        (n_shingles - min_overlap).alias("spare"),
        posexplode("tokens").alias("offset", "token"),
    )
    benchmark_filter = _TokenFilter.of(
        windows.select(explode("tokens").alias("token")), shingle_sizes, rule
    )
    corpus_counts = map_batches(
        texts.select("text"),
        _count_shingles,
        _TOKEN_COUNTS_SCHEMA,
        known=benchmark_filter,
    )
    token_counts = (
        corpus_counts.union(shingles.select("token", lit(1)))
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
    )
    rarest_first = Window.partitionBy("window").orderBy("uses", "token", "offset")
    ranked = skew_join(shingles, token_counts, "token").withColumn(
        "rank", row_number().over(rarest_first)
    )
    return ranked.filter("rank <= spare + 1").drop("rank", "uses")


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = col("start")
    length = col("length")
    shingle_size = col("shingle_words")
    candidates = (
        doc_probes.select("key", "n_words", inline("probes"))
        .join(prefixes, "token")
        .withColumn("start", col("position") - col("offset"))
        .filter((length <= col("n_words")) & start.between(0, col("n_words") - length))
    )
    slice_start = (start - col("context_start") + 1).cast("int")
    with_words = candidates.withColumns(
        {
            "found": F.slice(split("context", " "), slice_start, length),
            "own": split("window", " "),
        }
    )
    mismatches = F.filter(
        sequence(lit(1), length - shingle_size + 1),
        lambda offset: F.slice("found", offset, shingle_size)
        != F.slice("own", offset, shingle_size),
    )
    is_match = (col("found") == col("own")) | (
        (col("spare") > 0) & (F.size(mismatches) <= col("spare"))
    )
    span = struct(start, (start + length).alias("end"))
    return with_words.filter(is_match).select("key", "window", span.alias("span"))


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of `spans`, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc[1], span["end"])
        return array(acc[0] + max_end - greatest(acc[1], span["start"]), max_end)

    return aggregate(spans, lit([0, 0]).cast("array<long>"), merge_span)[0]


@dataclass(frozen=True)
class _TokenFilter:
    """A bitmap membership filter for tokens, with no false negatives and few false positives."""

    bitmap: Broadcast
    shingle_sizes: list[int]

    @classmethod
    def of(
        cls, tokens: DataFrame, shingle_sizes: list[int], rule: OverlapRule
    ) -> _TokenFilter:
        bitmap = np.zeros(rule.filter_bits // 64, np.int64)
        cell = shiftright("token", 6).bitwiseAND(len(bitmap) - 1).alias("cell")
        bits = expr("bit_or(shiftleft(1L, int(token & 63)))").alias("bits")
        cells = tokens.groupBy(cell).agg(bits).toArrow()
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(tokens.sparkSession.sparkContext.broadcast(bitmap), shingle_sizes)

    def passing(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and tokens of shingles that pass the filter, sorted by position."""
        bitmap, matches = self.bitmap.value, []
        for size in self.shingle_sizes:
            tokens = words.fingerprints(size).view(np.int64)
            positions = np.flatnonzero(
                bitmap[(tokens >> 6) & (len(bitmap) - 1)] >> (tokens & 63) & 1
            )
            positions = positions[
                positions + size <= words.bounds[words.text_of(positions) + 1]
            ]
            matches.append([positions, tokens[positions]])
        positions, tokens = np.concatenate(matches, axis=1)
        order = np.argsort(positions, kind="stable")
        return positions[order], tokens[order]


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(batch["text"], NON_ALPHANUMERIC, lower=True)


def _join_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    word_strings = words.vocabulary.take(
        words.ids[concat_ranges(starts, lengths)]
    ).cast(pa.string())
    return pc.binary_join(
        make_list_array(lengths_to_offsets(lengths), word_strings), " "
    )


def _extract_windows(batches: Batches, rule: OverlapRule) -> Batches:
    def iter_windows(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = _tokenize_batch(batch)
        for item_id, item_start, n_words in zip(
            batch["item_id"].to_pylist(), words.bounds, words.counts
        ):
            if length := min(rule.window_words, int(n_words)):
                shingle_size = min(rule.shingle_words, length)
                tokens = words.fingerprints(shingle_size).view(np.int64)
                starts = np.arange(item_start, item_start + n_words - length + 1)
                window_texts = _join_word_ranges(
                    words, starts, np.full(len(starts), length)
                ).to_pylist()
                for start, window in zip(starts, window_texts):
                    yield item_id, window, length, shingle_size, tokens[
                        start : start + length - shingle_size + 1
                    ]

    for batch in slices(batches):
        yield from rows_to_batches(iter_windows(batch), _WINDOWS_SCHEMA)


def _count_shingles(batches: Batches, known: _TokenFilter) -> Batches:
    for batch in slices(batches):
        _, tokens = known.passing(_tokenize_batch(batch))
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), schema=_TOKEN_COUNTS_SCHEMA
        )


def _extract_probes(batches: Batches, wanted: _TokenFilter, reach: int) -> Batches:
    """Extract each document's candidate prefix tokens, with enough context to verify a window."""
    for batch in slices(batches):
        words = _tokenize_batch(batch)
        positions, tokens = wanted.passing(words)
        doc_indices = words.text_of(positions)
        doc_starts = words.bounds[doc_indices]
        starts = np.maximum(positions - reach + 1, doc_starts)
        ends = np.minimum(positions + reach, words.bounds[doc_indices + 1])
        probes = pa.StructArray.from_arrays(
            [
                tokens,
                positions - doc_starts,
                starts - doc_starts,
                _join_word_ranges(words, starts, ends - starts),
            ],
            fields=list(_PROBE_TYPE),
        )
        probes_per_doc = make_list_array(
            np.searchsorted(positions, words.bounds), probes
        )
        columns = [batch["doc_id"], batch["key"], words.counts, probes_per_doc]
        yield pa.record_batch(columns, schema=_DOC_PROBES_SCHEMA)
