"""Write pages as WARC archives (ISO 28500) and extract records, even from corrupt archives."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.llm.text import sanitize_text
from barcast.storage import Storage, escape_glob

RECORDS_PER_ARCHIVE = 10_000

_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TARGET_URI = re.compile(rb"\r\nWARC-Target-URI:[ \t]*([^\r\n]*)", re.IGNORECASE)
_MAX_HEADER_BYTES = 2**20
_DECOMPRESS_CHUNK_BYTES = 2**14

_RECORD_SCHEMA = (
    "replica string, archive string, offset long, length long, record_id string, "
    "target_uri string, digest binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write ``(page_id, url, html)`` rows as response records. ``output_dir`` must not exist.

    Null HTML becomes an empty body and a null URL becomes ``about:blank``. Line breaks in URLs are
    escaped. Record ids are derived from row content, so duplicate rows produce identical records.
    """
    body = sanitize_text("html")
    response = _format_message(
        "HTTP/1.1 200 OK", {"Content-Type": F.lit("text/html; charset=utf-8")}, body
    )
    row_hash = F.md5(
        F.concat_ws(" ", F.col("page_id").cast("string"), "url", F.xxhash64(body))
    )
    headers = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": F.regexp_replace(
            row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
        ),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(
            _escape_newlines(F.col("url")), F.lit("about:blank")
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    writer = pages.select(_format_message("WARC/1.1", headers, response)).write
    writer.option("maxRecordsPerFile", records_per_archive)
    writer.text(output_dir, compression="none", lineSep=_BLANK_LINE.decode())


def read_archives(spark: SparkSession, input_dir: str, replica: str) -> DataFrame:
    """Read files recursively as ``(replica, archive, content)``, named by their relative paths.

    Spark loads each file in full, up to a 2 GiB limit, and skips hidden and empty files.
    """
    depth = len(
        re.split("/+", Storage(spark, input_dir).qualified(input_dir).rstrip("/"))
    )
    files = spark.read.load(
        escape_glob(input_dir), "binaryFile", recursiveFileLookup=True
    )
    relative_path = F.split("path", "/+", depth + 1)[depth]
    return files.select(
        F.lit(replica).alias("replica"), relative_path.alias("archive"), "content"
    )


def extract_hashed_records(archives: DataFrame) -> DataFrame:
    """Split ``(replica, archive, content)`` into records with byte range, id, URI and SHA-256.

    Every byte belongs to exactly one row: invalid bytes form a row that extends to the next valid
    record. In ``*.gz`` archives each gzip member is a record, hashed in compressed form. Null or
    empty content produces one row of length 0.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                replica, archive, content = (value.as_py() for value in row)
                records = _iter_records(
                    content or b"", compressed=(archive or "").endswith(".gz")
                )
                rows = [(replica, archive, *record) for record in records]
                yield pa.record_batch(list(zip(*rows)), schema)

    return archives.select("replica", "archive", "content").mapInArrow(
        extract_records, _RECORD_SCHEMA
    )


def _format_message(
    start_line: str, headers: dict[str, Column], body: Column
) -> Column:
    headers = {**headers, "Content-Length": F.octet_length(body).cast("string")}
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *header_lines, F.lit(""), body)


def _escape_newlines(url: Column) -> Column:
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _iter_records(content: bytes, compressed: bool) -> Iterator[tuple]:
    """Yield ``(offset, length, record_id, target_uri, digest)`` for consecutive archive spans."""
    marker, parse = (
        (_MEMBER_START, _parse_gzip_member)
        if compressed
        else (_RECORD_START, _parse_plain_record)
    )
    view, start = memoryview(content), 0
    while True:
        end, header = parse(content, start)
        if end is None:
            candidates = (
                match.start() for match in marker.finditer(content, start + 1)
            )
            end = next(
                (offset for offset in candidates if parse(content, offset)[0]),
                len(content),
            )
        matches = (pattern.search(header) for pattern in (_RECORD_ID, _TARGET_URI))
        header_values = (
            match and match[1].decode(errors="replace") for match in matches
        )
        yield start, end - start, *header_values, hashlib.sha256(
            view[start:end]
        ).digest()
        if end == len(content):
            return
        start = end


def _parse_plain_record(content: bytes, start: int) -> tuple[int | None, bytes]:
    """Return the end offset (None if invalid) and header of the record at ``start``."""
    header_end = content.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    header = content[start : header_end + len(_BLANK_LINE)] if header_end >= 0 else b""
    if _RECORD_START.match(header) and (length_match := _CONTENT_LENGTH.search(header)):
        block_end = start + len(header) + int(length_match[1])
        if content.startswith(_BLANK_LINE, block_end):
            return block_end + len(_BLANK_LINE), header
    return None, header


def _parse_gzip_member(content: bytes, start: int) -> tuple[int | None, bytes]:
    """Return the end offset (None if invalid) and WARC header of the gzip member at ``start``.

    Only a prefix of the decompressed data is retained.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    prefix = b""
    offset = start
    while not decompressor.eof and offset < len(content):
        chunk = content[offset : offset + _DECOMPRESS_CHUNK_BYTES]
        try:
            prefix += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(prefix)]
        except zlib.error:
            break
        offset += len(chunk)
    end = offset - len(decompressor.unused_data) if decompressor.eof else None
    return end, prefix.partition(_BLANK_LINE)[0]
