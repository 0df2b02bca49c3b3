"""Tests for WARC archives: lossless round trips and handling of synthetic corruption."""

import gzip
import hashlib
import io
from base64 import b32encode
from urllib.parse import urlparse

import pytest

from tests.llm.support import generate_text, sorted_rows, with_clashing_columns
from tests.support import at, collect_tuples
from trackflow.llm.warc import (
    format_record,
    iter_gzip_members,
    parse_record,
    read_archives,
    write_archives,
)
from trackflow.session import create_local_dataframe

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0"


def pages(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id long, url string, html string")
    )


def record(html: bytes = b"<p>hello</p>") -> bytes:
    return format_record(1, b"http://a.invalid/", html, None, "2024-01-01T00:00:00Z")


def test_round_trip_of_edge_case_pages(spark, tmp_path, any_plan):
    rows = [
        (5, "http://a.invalid/ü\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
        (3, "http://b.invalid/", WARC_LIKE_PAYLOAD),
        (None, "http://c.invalid/", WARC_LIKE_PAYLOAD),
        (8, None, None),
        (9, "", ""),
        *[(7, "http://d.invalid/", "twice")] * 2,
        (None, None, "alone"),
    ]
    output_dir = str(tmp_path / "a [folder]")
    write_archives(pages(spark, rows), output_dir, at())
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    expected = [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            None if refers_to else payload,
            len(payload),
            digest,
        )
        for (page_id, _, html), refers_to in zip(
            rows, [3, None, 3, None, 8, None, None, None]
        )
        for payload in [(html or "").encode()]
        for digest in ["sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()]
    ]
    valid_df = read_archives(spark, output_dir).filter("problem IS NULL")
    assert sorted_rows(collect_tuples(valid_df, *columns)) == sorted_rows(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_archives(pages(spark, rows), str(tmp_path / "out"), at(), min_revisit_bytes=3)
    records_df = read_archives(spark, str(tmp_path / "out"))
    assert dict(collect_tuples(records_df, "page_id", "refers_to")) == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


def test_archive_with_a_large_record_is_valid_gzip(spark, tmp_path):
    rows = [(1, None, "first"), (2, None, generate_text(1, 1_000) * 3_500)]
    write_archives(pages(spark, rows).coalesce(1), str(tmp_path / "out"), at())
    (archive,) = tmp_path.glob("out/*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).count(b"WARC/1.1\r\n") == 2
    records_df = read_archives(
        spark, str(tmp_path), lambda uri: open(urlparse(uri).path, "rb")
    )
    assert collect_tuples(records_df, "page_id", "payload_bytes") == [
        (n, len(html)) for n, _, html in rows
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"), at())
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


def test_reader_recovers_after_corrupt_gzip_member():
    valid, oversized = (
        gzip.compress(record(generate_text(1, n).encode()), mtime=0)
        for n in (20_000, 90_000)
    )
    corrupt = valid[:50] + bytes(20) + valid[70:]
    stream = io.BytesIO(valid + corrupt + oversized + valid + valid[:-9])
    members = list(iter_gzip_members(stream, max_bytes=200_000))
    assert [member.problem for member in members] == [
        None,
        "gzip member is damaged",
        "record is too large",
        None,
        "gzip member is cut off",
    ]
    assert (
        members[3].offset == 2 * len(valid) + len(oversized)
        and members[3].data == members[0].data
    )


@pytest.mark.parametrize(
    ("data", "problem"),
    [
        (record(), None),
        (record().replace(b"WARC-Type: ", b"warc-type:\r\n  "), None),
        (record().replace(b"hello", b"jello"), "block digest is wrong"),
        (
            record().replace(b"hello", b"jello").replace(b"-Block-", b"-"),
            "payload digest is wrong",
        ),
        (record().replace(b"hello", b"hell"), "block does not match Content-Length"),
        (b"<html>", "not a WARC record"),
    ],
    ids=["sound", "folded", "block", "payload", "length", "other"],
)
def test_records_are_validated(data, problem):
    assert parse_record(data).get("problem") == problem
