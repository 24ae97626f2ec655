"""Random-access storage of token ids as directly addressable codes (DACs).

A store is a folder of shards in ascending `doc_id` order, plus a manifest with each shard's first
token position. A shard has the following layout, with numbers as 8-byte little-endian integers:

    `TOKENDAC`, the document count, the document ids, their token offsets,
    a null mask of one byte per document (1 for a null id), and the codes in the `dac` format
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, substring

from tillhouse.llm import dac, shards
from tillhouse.llm.arrays import lengths_to_offsets, find_run_offsets
from tillhouse.llm.corpus import materialize_and_free_shuffles
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batches,
    batches_to_rows,
    make_list_array,
    map_batches,
    slices,
)
from tillhouse.llm.tokenisation import Vocabulary
from tillhouse.operators.ordered import with_exclusive_cumsum
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import join_path

_MAGIC = b"TOKENDAC"
_RANGE_KEY_CHARS = 128
_TOKENS_PER_READ = 1 << 18
_TOKENS_PER_PAGE = 1 << 20

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
_DOCUMENTS_WITH_IDS_SCHEMA = _DOCUMENTS_SCHEMA.append(
    pa.field("ids", pa.list_(pa.int64()))
)
_TOKENS_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, shard_tokens: int = 4_000_000
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`) into a new store and return its manifest.

    Null or empty text is encoded as just the end id. Every row is stored: null ids sort first, and
    duplicate ids are ordered by text. Documents are never split, so a very long one makes its shard
    exceed `shard_tokens`. Other columns are ignored, and empty input yields an empty store.
    """
    spark = docs.sparkSession
    folder = shards.resolve_new_folder(spark, folder)
    texts = docs.select(col("doc_id").cast("long"), "text")
    # The text prefix spreads a skewed id across partitions. It is short because Spark samples keys.
    partitioned = texts.repartitionByRange(
        "doc_id", substring("text", 1, _RANGE_KEY_CHARS)
    )
    shard_stats = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"),
        _write_shards,
        _MANIFEST_SCHEMA,
        folder=folder,
        vocabulary=spark.sparkContext.broadcast(vocabulary),
        shard_tokens=shard_tokens,
    )
    manifest = with_exclusive_cumsum(
        materialize_and_free_shuffles(shard_stats),
        [],
        ["file"],
        "n_tokens",
        "first_token",
    )
    return shards.commit_manifest(manifest, folder)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode a store into `doc_id`, `start`, `n_tokens`, `ids_crc32` and, optionally, `ids`.

    `start` is the number of tokens before the document. The checksum is computed over the decoded
    ids as little-endian unsigned 32-bit integers.
    """
    files = shards.read_manifest(spark, folder).select("file", "first_token")
    return map_batches(
        files.repartition(get_shuffle_partitions(spark)),
        _read_shards,
        _DOCUMENTS_WITH_IDS_SCHEMA if with_ids else _DOCUMENTS_SCHEMA,
        folder=shards.get_qualified_uri(spark, folder),
        with_ids=with_ids,
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the `token_id` at each distinct `position`, dropping out-of-range positions."""
    spark = positions.sparkSession
    first = col("first_token")
    last = col("first_token") + col("n_tokens") - 1
    pages = sequence(floor(first / _TOKENS_PER_PAGE), floor(last / _TOKENS_PER_PAGE))
    lookups = (
        positions.select(col("position").cast("long"))
        .distinct()
        .withColumn("page", floor(col("position") / _TOKENS_PER_PAGE))
        .join(
            shards.read_manifest(spark, folder).withColumn("page", explode(pages)),
            "page",
        )
        .filter(col("position").between(first, last))
        .select("file", "first_token", "position")
        .sortWithinPartitions("position")
    )
    return map_batches(
        lookups,
        _lookup_token_batches,
        _TOKENS_SCHEMA,
        folder=shards.get_qualified_uri(spark, folder),
    )


class ShardReader:
    """Reader for one open shard. `tokens[i]` fetches a single token with a few small reads."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(16, 0)
        if header[:8] != _MAGIC:
            raise ValueError("not a shard of a token store")
        self._file = file
        self._count = int.from_bytes(header[8:], "little")
        codes_offset = 24 + 17 * self._count
        self.tokens = dac.DacReader(
            lambda offset, size: file.read_at(size, codes_offset + offset)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        index_bytes = self._file.read_at(17 * self._count + 8, 16)
        count = self._count
        values = np.frombuffer(index_bytes, "<i8", 2 * count + 1)
        null_mask = np.frombuffer(index_bytes, bool, offset=values.nbytes)
        return pa.array(values[:count], mask=null_mask), values[count:]

    @staticmethod
    def write(
        file: pa.NativeFile, doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray
    ) -> None:
        values = np.concatenate(
            [[len(doc_ids)], doc_ids.fill_null(0), lengths_to_offsets(counts)]
        )
        file.write(
            _MAGIC
            + values.astype("<i8").tobytes()
            + np.array(doc_ids.is_null()).tobytes()
        )
        file.write(dac.encode(ids))


def _write_shards(
    batches: Batches, folder: str, vocabulary: Broadcast, shard_tokens: int
) -> Batches:
    def buffer_shards() -> Iterator[list[tuple]]:
        chunks = []
        for batch in slices(batches):
            chunks.append(
                (batch["doc_id"].to_pylist(), *vocabulary.value.encode(batch["text"]))
            )
            if sum(len(ids) for _, ids, _ in chunks) >= shard_tokens:
                yield chunks
                chunks.clear()
        if chunks:
            yield chunks

    def write_shard(chunks: list[tuple], name: str) -> tuple[str, int, int]:
        doc_ids, ids, counts = zip(*chunks)
        doc_ids = pa.concat_arrays([pa.array(chunk, pa.int64()) for chunk in doc_ids])
        with shards.new_file(folder, name) as file:
            ShardReader.write(
                file, doc_ids, np.concatenate(counts), np.concatenate(ids)
            )
        return name, len(doc_ids), sum(map(len, ids))

    return rows_to_batches(
        map(write_shard, buffer_shards(), shards.task_file_names(".dac")),
        _MANIFEST_SCHEMA,
    )


def _read_shards(batches: Batches, folder: str, with_ids: bool) -> Batches:
    for name, first_token in batches_to_rows(batches):
        with shards.open_file(join_path(folder, name)) as file:
            shard = ShardReader(file)
            doc_ids, offsets = shard.documents()
            batch_bounds = find_run_offsets(offsets[:-1] // _TOKENS_PER_READ)
            for first, stop in zip(batch_bounds, batch_bounds[1:]):
                ids = shard.tokens.between(int(offsets[first]), int(offsets[stop]))
                local_offsets = offsets[first : stop + 1] - offsets[first]
                checksums = [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(local_offsets, local_offsets[1:])
                ]
                starts = first_token + offsets[first:stop]
                batch = pa.record_batch(
                    [doc_ids[first:stop], starts, np.diff(local_offsets), checksums],
                    schema=_DOCUMENTS_SCHEMA,
                )
                if with_ids:
                    batch = batch.append_column(
                        "ids", make_list_array(local_offsets, ids.astype(np.int64))
                    )
                yield batch


def _lookup_token_batches(batches: Batches, folder: str) -> Batches:
    def iter_tokens() -> Iterator[tuple[int, int]]:
        for (name, first_token), rows in groupby(
            batches_to_rows(batches), lambda row: row[:2]
        ):
            with shards.open_file(join_path(folder, name)) as file:
                tokens = ShardReader(file).tokens
                yield from (
                    (position, tokens[position - first_token]) for *_, position in rows
                )

    return rows_to_batches(iter_tokens(), _TOKENS_SCHEMA)
