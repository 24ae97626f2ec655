"""Deduplicated WARC 1.1 archives: each payload is stored once and duplicates become revisit records.

Only headers are shuffled by payload digest, to find each payload's original and to join revisit
records to it. Each record is a separate gzip member, so a reader can start at any record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha1, struct

from tillhouse.llm import shards
from tillhouse.llm.corpus import materialize_and_free_shuffles
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batches,
    batches_to_rows,
    map_batches,
    slices,
)
from tillhouse.operators.joins import skew_join
from tillhouse.session import get_shuffle_partitions

_SUFFIX = ".warc.gz"
_GZIP_LEVEL = 3
_RECORDS_PER_BATCH = 256
_PLACEHOLDER_URL = "about:blank"
_PAGE_ID_HEADER = "WARC-Page-ID"

# Values defined by the WARC 1.1 standard.
_WARC_VERSION = "WARC/1.1"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) and return the file manifest.

    Among duplicate payloads of at least `min_revisit_bytes`, the page with the largest id becomes
    the response record and the others become revisit records. All headers are newly generated,
    using `date` or the current time.

    `html` is either text, stored as UTF-8, or bytes; null is an empty payload. A null id ranks
    lowest and is omitted from the header. A null URL is written as `about:blank`, and control
    characters and spaces in URLs are percent-encoded. Duplicate rows get the same record type but
    distinct record ids. Other columns are ignored, and empty input yields a folder with no archives.
    """
    folder = shards.resolve_new_folder(pages.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        struct(col("page_id").cast("long").alias("id"), "url").alias("page"),
        sha1(payload).alias("digest"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    headers = materialize_and_free_shuffles(
        hashed_pages.drop("payload").filter(col("size") >= min_revisit_bytes)
    )
    originals = headers.groupBy("digest").agg(F.max("page").alias("original"))
    revisits = materialize_and_free_shuffles(
        skew_join(headers, originals, "digest").filter("page != original")
    )
    responses = hashed_pages.join(
        revisits.select("page", "digest").distinct(), ["page", "digest"], "anti"
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    manifest = map_batches(
        records.select(*_WarcPage._fields).sortWithinPartitions(
            "page.id", "digest", "page.url"
        ),
        _write_warc_files,
        _MANIFEST_SCHEMA,
        folder=folder,
        archive_bytes=archive_bytes,
        date=f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        run=uuid.uuid4(),
    )
    return shards.commit_manifest(manifest, folder)


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Stream the response and revisit records of all `.warc` and `.warc.gz` files in a folder.

    Returns `page_id`, `url`, `record_type`, `record_id`, `date`, `payload_digest` (SHA-1 in hex),
    `payload_bytes` and `payload`. The last two are null for a revisit. A truncated record or a
    payload digest mismatch fails the job.
    """
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    paths = reader.format("binaryFile").load(folder).select("path")
    partitioned_paths = paths.repartition(get_shuffle_partitions(spark))
    return map_batches(
        partitioned_paths,
        _read_warc_files,
        _RECORDS_SCHEMA,
        with_payloads=with_payloads,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and size from a response with the same digest.

    Adds `refers_to`, the matching response's `page_id`, which is null for response records. If
    several responses match, the one with the largest id is used. Unmatched revisits are unchanged.
    """
    records = materialize_and_free_shuffles(records)
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload"
    )
    original = F.max(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    )
    originals = responses.groupBy("payload_digest").agg(original.alias("original"))
    resolved = skew_join(
        revisits,
        originals.select("payload_digest", "original.*"),
        "payload_digest",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


class _WarcPage(NamedTuple):
    page: dict
    digest: str
    size: int
    original: dict | None
    payload: bytes | None


def _write_warc_files(
    batches: Batches, folder: str, archive_bytes: int, date: str, run: uuid.UUID
) -> Batches:
    def iter_gzip_members() -> Iterator[bytes]:
        previous, duplicate_index = None, 0
        for page in map(_WarcPage._make, batches_to_rows(slices(batches, "payload"))):
            previous, duplicate_index = page, (
                duplicate_index + 1 if page == previous else 0
            )
            yield gzip.compress(
                _record(page, duplicate_index, date, run), _GZIP_LEVEL, mtime=0
            )

    def write_files() -> Iterator[tuple[str, int, int]]:
        members = iter_gzip_members()
        for first_member, name in zip(members, shards.task_file_names(_SUFFIX)):
            count = size = 0
            with shards.new_file(folder, name) as file:
                for member in chain([first_member], members):
                    count, size = count + 1, size + file.write(member)
                    if size >= archive_bytes:
                        break
            yield name, count, size

    return rows_to_batches(write_files(), _MANIFEST_SCHEMA)


def _record(row: _WarcPage, duplicate_index: int, date: str, run: uuid.UUID) -> bytes:
    def make_record_id(page: dict, duplicate_index: int) -> str:
        return f"<{uuid.uuid5(run, repr((page['id'], page['url'], row.digest, duplicate_index))).urn}>"

    def format_target_uri(page: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or _PLACEHOLDER_URL,
        )

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row.size,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (row.payload or b"")
    fields = {
        "WARC-Type": "revisit" if row.original else "response",
        "WARC-Record-ID": make_record_id(row.page, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(row.page),
        _PAGE_ID_HEADER: row.page["id"],
        "WARC-Payload-Digest": _format_sha1_digest(bytes.fromhex(row.digest)),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    if row.original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(row.original, 0),
            "WARC-Refers-To-Target-URI": format_target_uri(row.original),
            "WARC-Refers-To-Date": date,
        }
    return _encode_headers(_WARC_VERSION, fields) + block + b"\r\n\r\n"


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _read_warc_files(batches: Batches, with_payloads: bool) -> Batches:
    def iter_records() -> Iterator[tuple]:
        for (path,) in batches_to_rows(batches):
            with shards.open_file(path) as file:
                compression = "gzip" if path.endswith(".gz") else None
                stream = io.BufferedReader(pa.input_stream(file, compression), 1 << 20)
                for fields, block in _parse_records(stream, path):
                    if fields.get("warc-type") in ("response", "revisit"):
                        yield _record_to_row(fields, block, with_payloads)

    return rows_to_batches(iter_records(), _RECORDS_SCHEMA, _RECORDS_PER_BATCH)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: a record starts with {line[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline()).strip():
            if line[:1].isspace():
                fields[name] += " " + line.strip().decode(errors="replace")
            else:
                name, _, value = (
                    p.strip().decode(errors="replace") for p in line.partition(b":")
                )
                fields[name := name.lower()] = value
        size = int(fields.get("content-length", -1))
        block = stream.read(max(size, 0))
        if len(block) != size:
            raise ValueError(
                f"{path}: record {fields.get('warc-record-id')} is truncated"
            )
        yield fields, block


def _record_to_row(
    fields: Mapping[str, str], block: bytes, with_payload: bool
) -> tuple:
    algorithm, _, header_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    digest, payload = None, None
    if algorithm == "sha1":
        digest = (
            header_digest
            if len(header_digest) == 40
            else b32decode(header_digest, casefold=True).hex()
        )
    if fields["warc-type"] == "response":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        header_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        if header_digest not in (None, digest):
            raise ValueError(
                f"record {fields.get('warc-record-id')} contradicts its digest"
            )
    page_id = fields.get(_PAGE_ID_HEADER.lower())
    url = fields.get("warc-target-uri")
    return (
        None if page_id is None else int(page_id),
        None if url == _PLACEHOLDER_URL else url,
        fields["warc-type"],
        fields.get("warc-record-id"),
        fields.get("warc-date"),
        digest,
        None if payload is None else len(payload),
        payload if with_payload else None,
    )
