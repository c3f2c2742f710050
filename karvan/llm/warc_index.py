"""Random access to WARC files: write seekable files, index them, and fetch individual records.

Public crawls compress each record as a separate gzip member. An index stores each member's byte range, so a job
that needs a fraction of a crawl can filter the index and read only those bytes. Tasks do range reads through
PyArrow, so file URIs must use one of the ``RANGED_SCHEMES``. Only one record must fit in memory.
"""

import gzip
import io
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError, FileReadError
from karvan.llm.frames import by_name, unpack_row, pack_row
from karvan.llm.warc import RECORD_END, REVISIT, header_field, parse_records
from karvan.operators.joins import salted_join
from karvan.runtime import task_count
from karvan.sources.archives import RANGED_SCHEMES, RemoteFile
from karvan.sources.blobs import expand_files
from karvan.sources.files import Location, OwnLocation

FILE_BYTES = 1 << 30
# Maps index columns to the WARC header fields they are read from.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_LOCATION_COLUMNS = ["file", "offset", "length", "checksum"]
_CHUNK_BYTES, _READ_BYTES = 1 << 20, 1 << 14
_GZIP_MAGIC = b"\x1f\x8b\x08"


def write_seekable_warc(
    records: DataFrame, path: str, file_bytes: int = FILE_BYTES
) -> None:
    """Write records to a new directory of ``*.warc.gz`` files of about ``file_bytes``, one gzip member per record.

    There is no shuffle, and each task preserves record order and duplicates. Null payloads are written as empty, and
    rows with a null ``head`` are skipped. The directory appears only once it is complete. This relies on renames,
    which object stores implement as copies.
    """
    spark = records.sparkSession
    chunk_bytes = min(file_bytes, _CHUNK_BYTES)
    if (output_dir := Location(spark, path).absolute()).exists():
        raise FileExistsError(path)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record.as_py(), 6, mtime=0)
            for batch in batches
            for record in batch[0]
        )
        return (
            pa.record_batch({"chunk": [chunk[:-1]]})
            for chunk in _iter_chunks(members, chunk_bytes)
        )

    serialized = F.concat(
        "head", F.coalesce("payload", F.lit(b"")), F.lit(RECORD_END.encode())
    )
    chunks = (
        records.filter("head IS NOT NULL")
        .select(serialized.alias("record"))
        .mapInArrow(compress, "chunk binary")
    )
    staging_dir = Location(spark, output_dir.uri.rpartition("/")[0]).new_folder(
        ".draft"
    )
    try:
        # Spark's text writer commits task output exactly once, but appends a separator to every row.
        # The NUL separator restores the trailing zero byte stripped from each chunk.
        writer = chunks.selectExpr("string(chunk)").write.option(
            "maxRecordsPerFile", file_bytes // chunk_bytes
        )
        writer.text(staging_dir.uri, compression="none", lineSep="\0")
        for part in staging_dir.find("part-*"):
            OwnLocation(spark, part).move_to(
                Location(spark, f"{part.removesuffix('.txt')}.warc.gz")
            )
        staging_dir.move_to(output_dir)
    finally:
        staging_dir.remove()


def index_warc(spark: SparkSession, path: str) -> DataFrame:
    """Index the ``*.gz`` records under ``path`` by ``file``, ``offset``, ``length``, ``checksum`` and ``FIELDS``.

    A byte range that doesn't decompress to a record produces one row with a null checksum and null fields, and reading
    resumes at the next gzip member. A member with several records fails the job, as they can't be read individually.
    """
    if Location(spark, path).absolute().uri.partition(":")[0] not in RANGED_SCHEMES:
        raise ConfigurationError(f"Tasks can't read parts of the files in {path}")

    def index_file(file_path: str) -> Iterator[tuple[dict, int]]:
        for offset, length, head, payload in _iter_members(
            io.BufferedReader(RemoteFile(file_path), _CHUNK_BYTES)
        ):
            location = dict(
                zip(
                    _LOCATION_COLUMNS,
                    (file_path, offset, length, head and _checksum(head, payload)),
                )
            )
            yield location | {"head": head}, len(head or file_path)

    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    ).select("path")
    entries = expand_files(
        files,
        "path",
        index_file,
        "file string, offset long, length long, checksum long, head binary",
    )
    return entries.select(
        *_LOCATION_COLUMNS,
        *(header_field(field).alias(name) for name, field in FIELDS.items()),
    )


def resolve_revisits(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Replace the location of each revisit in ``entries`` with that of the original record, which holds the payload.

    ``entries`` is a subset of the stored ``index``. If several records share the referenced id, the first by location
    is used; if none has it, the location is null. Other rows are unchanged.
    """
    originals = index.filter(F.col("record_type") != REVISIT).groupBy(
        F.col("record_id").alias("refers_to")
    )
    original_locations = originals.agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("original")
    )
    joined = salted_join(
        entries.select(pack_row(), "refers_to"), original_locations, "refers_to", "left"
    )
    is_revisit = F.col("row.record_type") == REVISIT
    location = {
        name: F.when(is_revisit, F.col("original")[name]).otherwise(F.col("row")[name])
        for name in _LOCATION_COLUMNS
    }
    return unpack_row(joined, location)


def fetch_records(entries: DataFrame) -> DataFrame:
    """Add or replace the ``head`` and ``payload`` columns of index entries, reading only their byte ranges.

    Rows are repartitioned across all tasks, even if they point to one file. Duplicates are each fetched, and rows with
    a null checksum get nulls. A record that has changed since it was indexed fails the job.
    """
    file_cache = {}

    def fetch(
        file_path: str | None, offset: int, length: int, checksum: int | None
    ) -> Iterator[tuple[dict, int]]:
        if checksum is None:
            yield {}, 0
            return
        if file_path not in file_cache:
            file_cache.clear()
            file_cache[file_path] = RemoteFile(file_path)
        file_cache[file_path].seek(offset)
        head, payload = _read_member(
            io.BytesIO(file_cache[file_path].read(length))
        ) or (None, None)
        if head is None or _checksum(head, payload) != checksum:
            raise FileReadError(
                f"{file_path} no longer has the indexed record at byte {offset}"
            )
        yield {"head": head, "payload": payload}, len(head) + len(payload)

    repartitioned = entries.select(pack_row(), *_LOCATION_COLUMNS).repartition(
        task_count(entries.sparkSession)
    )
    ordered = repartitioned.sortWithinPartitions("file", "offset")
    fetched = expand_files(
        ordered, "file", fetch, "head binary, payload binary", *_LOCATION_COLUMNS[1:]
    )
    return unpack_row(fetched, by_name(["head", "payload"]))


def _iter_chunks(members: Iterator[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Concatenate whole gzip members into chunks of about ``chunk_bytes``, each ending in a zero byte."""
    for first_member in members:
        chunk = bytearray(first_member)
        while len(chunk) < chunk_bytes and (member := next(members, None)):
            chunk += member
        # A member ends with the high byte of its uncompressed size, which is zero below 16 MB.
        # If it is nonzero, append an empty member, which readers skip.
        yield bytes(chunk + gzip.compress(b"", mtime=0) if chunk[-1] else chunk)


def _iter_members(
    file: io.BufferedReader,
) -> Iterator[tuple[int, int, bytes | None, bytes | None]]:
    """Yield each gzip member's offset, length, head and payload. A contiguous corrupt range counts as one member."""
    file_size = file.seek(0, io.SEEK_END)
    corrupt_start = None
    file.seek(0)
    while (offset := file.tell()) < file_size:
        if (record := _read_member(file)) == (None, None):
            corrupt_start = offset if corrupt_start is None else corrupt_start
            _seek_member(file, offset + 1)
            continue
        if corrupt_start is not None:
            yield corrupt_start, offset - corrupt_start, None, None
            corrupt_start = None
        if record:
            yield offset, file.tell() - offset, *record
    if corrupt_start is not None:
        yield corrupt_start, file_size - corrupt_start, None, None


def _read_member(file: io.BufferedIOBase) -> tuple[bytes | None, bytes | None] | None:
    """Read one gzip member. Return ``(head, payload)``, ``(None, None)`` if it is corrupt, or None if it is empty."""
    chunks = _decompress_member(file)
    try:
        records = list(islice(parse_records(chunks), 2))
        deque(chunks, maxlen=0)
    except (zlib.error, EOFError):
        return None, None
    if len(records) > 1:
        raise ConfigurationError(
            "A gzip member holds several records; rewrite its file with write_seekable_warc"
        )
    return records[0] if records else None


def _decompress_member(file: io.BufferedIOBase) -> Iterator[bytes]:
    """Yield decompressed chunks of the member at the current offset. Once exhausted, leave the file just past it."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise EOFError
        yield decompressor.decompress(compressed)
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)


def _seek_member(file: io.BufferedReader, start: int) -> None:
    """Seek to the next gzip magic bytes at or after ``start``, or to the end of the file if there are none."""
    file.seek(start)
    while len(block := file.read(_READ_BYTES)) >= len(_GZIP_MAGIC):
        if (magic_offset := block.find(_GZIP_MAGIC)) >= 0:
            file.seek(magic_offset - len(block), io.SEEK_CUR)
            return
        file.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)


def _checksum(head: bytes, payload: bytes) -> int:
    return zlib.crc32(payload, zlib.crc32(head))
