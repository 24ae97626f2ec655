"""Tests for deduplicated WARC archives, using round trips and checks on the raw file bytes."""

import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import pages
from tillhouse.llm.warc import read_records, resolve_revisits, write_archives

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_HEADER_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 60_000
ROWS_WITH_ORIGINALS = [
    (1, "http://example.org/1", LARGE, 9),
    (1, "http://example.org/1", LARGE, 9),
    (None, None, LARGE, 9),
    (9, "http://example.org/9", LARGE, None),
    (3, "http://example.org/3", SMALL, None),
    (4, "http://example.org/ü", SMALL, None),
    (5, None, None, None),
    (6, "http://example.org/6", "", None),
    (7, "http://example.org/7", FAKE_WARC_HEADER_PAYLOAD, 8),
    (8, "http://example.org/8", FAKE_WARC_HEADER_PAYLOAD, None),
    (8, "http://example.org/8", "another page under the same id", None),
]


def test_pages_round_trip_and_large_payloads_are_deduplicated(spark, tmp_path):
    archive_dir = tmp_path / "my archives"
    rows = [row[:3] for row in ROWS_WITH_ORIGINALS]
    date = datetime(2024, 1, 15, tzinfo=UTC)
    manifest = write_archives(
        pages(spark, rows), str(archive_dir), archive_bytes=900, date=date
    )
    assert sum(row.n_records for row in manifest.collect()) == len(rows)

    expected = []
    for page_id, url, html, original_id in ROWS_WITH_ORIGINALS:
        payload, record_type = (html or "").encode(), (
            "revisit" if original_id else "response"
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (page_id, url, record_type, digest, len(payload), payload, original_id)
        )
    resolved_df = resolve_revisits(read_records(spark, str(archive_dir)))
    assert_same_rows(resolved_df.drop("record_id", "date"), expected)

    raw = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ).decode()
    type_by_id = {
        record_id: record_type
        for record_type, record_id in re.findall(
            r"Type: (\w+)\r\nWARC-Record-ID: (\S+)", raw
        )
    }
    assert len(type_by_id) == len(rows) == raw.count("WARC-Date: 2024-01-15T00:00:00Z")
    assert [
        type_by_id[record_id] for record_id in re.findall(r"WARC-Refers-To: (\S+)", raw)
    ] == ["response"] * 4
    assert raw.count(LARGE) == 1 and raw.count(SMALL) == 2


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    # Synthetic URL that attempts CRLF header injection.
    rows = [(1, "http://example.org/\r\nWARC-Type: revisit", "text")]
    write_archives(pages(spark, rows), str(tmp_path / "out"))
    record = read_records(spark, str(tmp_path / "out")).first()
    assert record.record_type == "response"
    assert record.url == "http://example.org/%0D%0AWARC-Type:%20revisit"


def test_reads_third_party_archives(spark, tmp_path):
    def make_record(record_type, block, extra_headers=""):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}"
        return f"{header}\r\n\r\n{block}\r\n\r\n"

    digest = hashlib.sha1(b"body").hexdigest()
    records = [
        make_record("warcinfo", "software: by hand"),
        make_record("response", "body", "X-Note: folded\r\n over two lines\r\n"),
        make_record("revisit", "", f"WARC-Payload-Digest: sha1:{digest}\r\n"),
        make_record("revisit", "", f"WARC-Payload-Digest: sha1:{'0' * 40}\r\n"),
    ]
    (tmp_path / "plain.warc").write_bytes("".join(records).encode())
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    expected = [("response", b"body"), ("revisit", b"body"), ("revisit", None)]
    assert_same_rows(resolved_df.select("record_type", "payload"), expected)

    # This file is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(records[1][:-6].encode())
    with pytest.raises(PythonException, match="truncated"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert (
        collect_rows(resolve_revisits(read_records(spark, str(tmp_path / "out")))) == []
    )
