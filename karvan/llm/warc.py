"""Build WARC records (ISO 28500) from crawled pages, and read and write WARC files.

A record is a row with binary ``head`` and ``payload`` columns. ``head`` holds the WARC header, plus the HTTP header
if the record contains an HTTP message. A serialized record is ``head``, ``payload`` and ``RECORD_END`` concatenated.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.llm.content_archive import ContentArchive, compute_payload_digest
from karvan.llm.frames import skew_aware_left_join, work_tables
from karvan.runtime import materialize

RECORD_END = "\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "head": pa.binary(),
        "payload": pa.binary(),
    }
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"(?im)^Content-Length:[ \t]*0*(\d{1,10})[ \t]*\r?$"
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n|\Z")
# Base32 alphabets: the one Spark outputs, then the one defined by RFC 4648.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: Column | datetime = UNKNOWN_TIME,
) -> ContentArchive:
    """Archive one record per page in a new directory, using the UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` becomes the
    response, and the rest become revisits that refer to it and have no payload. Smaller payloads are always responses.

    A null ``html`` becomes an empty payload, and long ones are not truncated. A null ``url`` becomes ``about:blank``,
    and line breaks, tabs and spaces in URLs are percent-encoded. Null ids sort last, and ties are broken by record id.
    Duplicate rows produce duplicate records. No other column is read, and empty input produces an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    utc_time = F.convert_timezone(
        None, F.lit("UTC"), F.coalesce(F.lit(captured_at), F.lit(UNKNOWN_TIME))
    )
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        uri.alias("uri"),
        F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        compute_payload_digest(payload).alias("digest"),
        payload_digest(payload).alias("label"),
        F.length(payload).alias("bytes"),
    )
    capture = F.struct(
        F.isnull("page_id").alias("lacks_id"),
        "page_id",
        _build_record_id().alias("id"),
        "uri",
        "date",
    )

    with work_tables(pages.sparkSession) as store:
        captures = store(
            captures.select(capture.alias("own"), "digest", "label", "bytes")
        )
        originals = captures.filter(F.col("bytes") >= min_revisit_bytes).groupBy(
            "digest"
        )
        originals = originals.agg(
            F.min("own").alias("first"), F.count("*").alias("pages")
        ).filter("pages > 1")
        joined = skew_aware_left_join(
            captures, store(originals), "digest", "pages", "own"
        )
        is_revisit = (F.col("own.id") != F.col("first.id")).eqNullSafe(True)
        response_digest = F.when(~is_revisit, F.col("digest")).alias("digest")
        headers = joined.select(
            "own.page_id", _build_header(is_revisit).alias("head"), response_digest
        )
        return ContentArchive.from_parts(headers, pages.select(payload), path)


def payload_digest(payload: Column | str) -> Column:
    """Compute the Base32 SHA-1 that WARC tools expect. It isn't collision-resistant, so deduplication avoids it."""
    parts = F.transform(
        F.regexp_extract_all(F.sha1(payload), F.lit("(.{10})")),
        lambda part: F.lpad(F.conv(part, 16, 32), 8, "0"),
    )
    return F.translate(F.array_join(parts, ""), *_BASE32_DIGITS)


def header_field(name: str, head: str = "head") -> Column:
    """Extract a field's value from a record's WARC header, or null if it is missing."""
    warc_header = F.substring_index(F.col(head).cast("string"), RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to a new directory, one WARC file per task. With ``gzip``, each file is one compressed stream."""
    text = F.concat("head", F.coalesce("payload", F.lit(b""))).cast("string")
    records.select(text).write.text(path, compression=compression, lineSep=RECORD_END)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records under ``path``, each with its source ``file`` and zero-based ``position`` in that file.

    ``*.gz`` files are streamed, whether compressed as one stream or per record, so only one record must fit in
    memory. Other files are loaded in full. A corrupt or truncated byte range produces one row with a null ``head``
    and ``payload``, and parsing resumes at the next record. A corrupt gzip stream fails the job.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    file_path = F.col("_metadata.file_path")
    is_compressed = F.col("_metadata.file_name").endswith(".gz")
    uncompressed = (
        reader.format("binaryFile")
        .load(path)
        .filter(~is_compressed)
        .select(file_path, "content")
    )
    # Gzip files are not splittable, so a single task receives all of a file's chunks in order.
    chunks = reader.text(path, lineSep=RECORD_END).filter(is_compressed)
    streamed = chunks.select(
        file_path, F.concat("value", F.lit(RECORD_END)).cast("binary")
    )
    return uncompressed.union(streamed).mapInArrow(
        _parse_files, "file string, position long, head binary, payload binary"
    )


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Build a per-page inventory from ``archive_pages`` records, resolving revisits to their responses.

    ``payload_bytes`` and ``payload_digest`` are computed from the response's payload, and ``verified`` is true if the
    digest in the record's own header matches. For a revisit, ``refers_to`` is the response's ``page_id``. A revisit
    whose response is missing gets nulls and is not verified.
    """
    is_revisit = F.col("record_type") == REVISIT
    metadata = records.select(
        header_field("X-Page-Id").try_cast("long").alias("page_id"),
        header_field("WARC-Type").alias("record_type"),
        F.coalesce(
            header_field("WARC-Refers-To"), header_field("WARC-Record-ID")
        ).alias("response_id"),
        header_field("WARC-Payload-Digest").alias("stated"),
        F.length("payload").cast("long").alias("bytes"),
        payload_digest("payload").alias("label"),
    )
    metadata = materialize(metadata)
    payload_info = F.struct("page_id", "bytes", "label")
    responses = metadata.groupBy("response_id").agg(
        F.min(F.when(~is_revisit, payload_info)).alias("response"),
        F.count_if(is_revisit).alias("revisits"),
    )
    resolved = skew_aware_left_join(
        metadata,
        materialize(responses.filter("revisits > 0")),
        "response_id",
        "revisits",
        "page_id",
    )
    response = F.when(is_revisit, F.col("response")).otherwise(payload_info)
    return resolved.select(
        "page_id",
        response["bytes"].alias("payload_bytes"),
        response["label"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, response["page_id"]).alias("refers_to"),
        (F.col("stated") == F.concat(F.lit("sha1:"), response["label"]))
        .eqNullSafe(True)
        .alias("verified"),
    )


def _build_record_id() -> Column:
    """Derive a deterministic version 8 UUID from the capture, so that task retries produce the same id."""
    capture_hash = F.sha2(
        F.concat_ws(
            " ", F.hex("digest"), "date", "uri", F.col("page_id").cast("string")
        ),
        256,
    )
    return F.regexp_replace(
        capture_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_header(is_revisit: Column) -> Column:
    def format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
        field_lines = (
            F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
            for name, value in fields.items()
        )
        return F.concat(
            F.concat_ws("\r\n", F.lit(start_line), *field_lines), F.lit(RECORD_END)
        )

    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("bytes")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": F.col("own.id"),
        "WARC-Date": F.col("own.date"),
        "WARC-Target-URI": F.col("own.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "label"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("first.id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("first.date")),
        "X-Page-Id": F.col("own.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("bytes")),
    }
    return F.concat(format_header("WARC/1.1", fields), http_header).cast("binary")


class _ChunkedStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = iter(chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(chunk)
        return bytes_read


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
    records, buffered_bytes = [], 0
    for file_path, rows in groupby(chunks, itemgetter(0)):
        for position, (head, payload) in enumerate(
            parse_records(chunk.as_py() for _, chunk in rows)
        ):
            records.append(
                {
                    "file": file_path,
                    "position": position,
                    "head": head,
                    "payload": payload,
                }
            )
            if (
                buffered_bytes := buffered_bytes
                + len(head or file_path)
                + len(payload or b"")
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[bytes | None, bytes | None]]:
    """Yield ``(head, payload)`` for each record in a byte stream, and ``(None, None)`` for each corrupt range."""
    stream = io.BufferedReader(_ChunkedStream(chunks))
    is_resyncing = False
    while line := stream.readline():
        if not line.strip():
            continue
        record = _parse_record(line, stream) if line.startswith(b"WARC/") else None
        if record or not is_resyncing:
            yield record or (None, None)
        is_resyncing = not record


def _parse_record(
    header: bytes, stream: io.BufferedReader
) -> tuple[bytes, bytes] | None:
    while (line := stream.readline()).rstrip(b"\r\n"):
        header += line
    if (
        not (length_match := _CONTENT_LENGTH_PATTERN.search(header))
        or int(length_match[1]) >= 2**31
    ):
        return None
    block = stream.read(int(length_match[1]))
    if stream.read(len(RECORD_END)) != RECORD_END.encode():
        return None
    payload_start = (
        _BLANK_LINE_PATTERN.search(block).end()
        if _HTTP_CONTENT_TYPE_PATTERN.search(header)
        else 0
    )
    return header + line + block[:payload_start], block[payload_start:]
