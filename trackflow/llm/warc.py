"""Writer and validating reader for WARC files (ISO 28500) with one gzip member per record."""

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackflow.llm.tasks import text_bytes, limit_arrow_batch_bytes
from trackflow.operators.joins import join_skewed
from trackflow.session import materialize_with_count
from trackflow.sources.folders import Folder

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_MEGABYTE = 1 << 20
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_megabytes: int = 32,
    level: int = 2,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record and the others become revisit records. Rows that tie for
    that id are all responses, and null ids sort last. Null HTML is written as an empty payload, a
    null URL as ``about:blank``, and other columns are ignored. Empty input produces a directory
    with no archives.

    Files go through Spark's own writer, so its credentials apply and task retries leave no partial
    output.
    """
    limit_arrow_batch_bytes(pages.sparkSession)
    hashed = pages.select(
        F.col("page_id").cast("long"),
        *(text_bytes(name).alias(name) for name in ("url", "html")),
    ).withColumn("content", F.unhex(F.sha2("html", 256)))
    originals, original_count = materialize_with_count(
        hashed.where(F.length("html") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined = join_skewed(hashed, originals, "content", "page_id", original_count)
    encode = partial(
        _encode, date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}", level=level
    )
    chunks = joined.select("page_id", "url", "html", "original").mapInArrow(
        encode, "run binary"
    )
    writer = chunks.select(F.col("run").cast("string")).write
    writer.options(maxRecordsPerFile=archive_megabytes).text(
        output_dir, "none", lineSep="\0"
    )

    target = Folder(pages.sparkSession, output_dir)
    for name in target.glob("part-*.txt"):
        target.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession,
    input_dir: str,
    opener: Callable[[str], BinaryIO] | None = None,
    max_record_bytes: int = 1024 * _MEGABYTE,
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``input_dir`` as one ``RECORD_SCHEMA`` row per gzip member.

    A task reads an archive sequentially and decompresses one record at a time. ``problem`` gives
    the reason a record is invalid: corrupt or truncated gzip data, a Content-Length mismatch, a
    digest mismatch, or a size above ``max_record_bytes``. Reading resumes at the next member. A
    revisit record has no payload, but reports the size and digest of the payload it refers to.

    By default Spark loads each file into memory. For archives too large for that, pass an
    ``opener`` that opens a file's URI as a stream inside the task.
    """
    limit_arrow_batch_bytes(spark)
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = spark.read.load(Folder(spark, input_dir).pattern, "binaryFile", **options)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_idx, path in enumerate(batch["path"].to_pylist()):
                buffer = None if opener else batch["content"][row_idx].as_buffer()
                with opener(path) if opener else pa.BufferReader(buffer) as stream:
                    for offset, data, error in iter_gzip_members(
                        stream, max_record_bytes
                    ):
                        fields = {"problem": error} if error else parse_record(data)
                        yield {"archive": path, "offset": offset} | fields

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunk_by_size(
            iter_records(batches), lambda row: 256 + len(row.get("payload", ""))
        ):
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    columns = ["path"] if opener else ["path", "content"]
    return files.select(*columns).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


class GzipMember(NamedTuple):
    offset: int
    data: bytes
    problem: str | None


def iter_gzip_members(stream: BinaryIO, max_bytes: int) -> Iterator[GzipMember]:
    """Decompress and yield non-empty members incrementally, seeking only after corrupt data."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        size = 0
        start = offset
        try:
            while not decompressor.eof and (
                pending := pending or stream.read(_READ_BYTES)
            ):
                chunk = decompressor.decompress(pending)
                offset += len(pending) - len(decompressor.unused_data)
                pending, size = decompressor.unused_data, size + len(chunk)
                if size <= max_bytes:
                    chunks.append(chunk)
            error = None if decompressor.eof else "gzip member is cut off"
        except zlib.error:
            error = "gzip member is damaged"
        if error:
            yield GzipMember(start, b"", error)
            offset = _seek_next_member(stream, start + 1)
            pending = b""
        elif size > max_bytes:
            yield GzipMember(start, b"", "record is too large")
        elif size:
            yield GzipMember(start, b"".join(chunks), None)


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    while True:
        stream.seek(offset)
        window = stream.read(_READ_BYTES)
        magic_idx = window.find(_GZIP_MAGIC)
        if magic_idx >= 0 or len(window) < len(_GZIP_MAGIC):
            return stream.seek(offset + (magic_idx if magic_idx >= 0 else len(window)))
        offset += len(window) - len(_GZIP_MAGIC) + 1


def parse_record(data: bytes) -> dict:
    """Parse and validate one WARC record, using only Content-Length to delimit its block."""
    raw_headers, _, body = data.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    length = _parse_int64(headers.get("content-length"))
    if not raw_headers.startswith(b"WARC/") or length is None or length < 0:
        return {"problem": "not a WARC record"}
    block = body[:length]
    expected_digest = headers.get("warc-payload-digest")
    record = {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to": _parse_int64(headers.get("refers-to-page-id")),
    }
    if body[length:] != _BLANK_LINE:
        return record | {"problem": "block does not match Content-Length"}
    if not _matches(headers.get("warc-block-digest"), block):
        return record | {"problem": "block digest is wrong"}

    is_http = headers.get("content-type", "").startswith("application/http")
    raw_http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if record["record_type"] == "revisit":
        size = _parse_int64(_parse_headers(raw_http_headers).get("content-length"))
        return record | {"payload_digest": expected_digest, "payload_bytes": size}
    if not _matches(expected_digest, payload):
        return record | {"problem": "payload digest is wrong"}
    digest = expected_digest or _sha1_digest(payload)
    return record | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _parse_int64(text: str | None) -> int | None:
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _sha1_digest(data: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(data).digest()).decode()}"


def _matches(expected_digest: str | None, data: bytes) -> bool:
    """Verify a Base32 or hex digest. Missing digests and unknown algorithms are accepted."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def format_record(
    page_id: int | None, url: bytes, html: bytes, original_id: int | None, date: str
) -> bytes:
    """Serialize a response record, or a revisit record if ``original_id`` is another page's id."""
    digest = _sha1_digest(html)
    is_revisit = original_id not in (None, page_id)
    http_headers = f"{_HTTP_HEAD}Content-Length: {len(html)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else html)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {target_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha1_digest(block),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _encode(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Encode pages as chunks of concatenated gzip members, omitting each chunk's last byte.

    The text writer restores that byte with its NUL line separator. A gzip member ends with the most
    significant byte of its uncompressed size, which is zero below 16 MiB. If a chunk ends with a
    larger member, an empty member is appended to supply the zero.
    """
    pages = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    members = (
        zlib.compress(format_record(*page, date), level, _GZIP_WBITS) for page in pages
    )
    for chunk in _chunk_by_size(members, len):
        if chunk[-1][-1]:
            chunk.append(zlib.compress(b"", level, _GZIP_WBITS))
        yield pa.record_batch([pa.array([b"".join(chunk)[:-1]])], ["run"])


def _chunk_by_size(items: Iterable, size_fn: Callable[[object], int]) -> Iterator[list]:
    chunk, chunk_bytes = [], 0
    for item in items:
        chunk.append(item)
        chunk_bytes += size_fn(item)
        if chunk_bytes >= _MEGABYTE:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
