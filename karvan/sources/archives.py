"""Read standalone files and ZIP archive members into DataFrames.

All readers return archive_id, member_path, file_name, size_bytes and content. Readers that extract a workbook also
record its ``listed_tables`` while it is in memory.
"""

import io
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from zipfile import ZipFile, ZipInfo

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import FileReadError
from karvan.runtime import task_count
from karvan.sources.blobs import ZIP_ERRORS, expand_files
from karvan.sources.files import Location
from karvan.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Workbook

WORKBOOK_SUFFIXES = (".xlsx", ".xls")
WHOLE_ARCHIVE_BYTES = 32 << 20
FILE_BYTES_PER_TASK = 4 << 20
# Maps Hadoop URI schemes to Arrow schemes for file systems that support range reads.
RANGED_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}

_FILE_NAME = "substring_index(member_path, '/', -1) as file_name"
_ARCHIVE = [
    "xxhash64(path) as archive_id",
    "path as archive_name",
    "content as zip_bytes",
]
_MEMBER_COLUMNS = (
    "member_path string, size_bytes bigint, content binary, listed_tables array<string>"
)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ZIP files under a folder using the ``delivery_archives`` table schema."""
    return _read_binary_files(spark, folder, "*.zip").selectExpr(*_ARCHIVE)


def read_archive_folder(
    spark: SparkSession, folder: str, unpack: tuple[str, ...] = WORKBOOK_SUFFIXES
) -> DataFrame:
    """Extract ZIP files of any size under a folder, with the same output as ``extract_archive_members``.

    Archives larger than ``WHOLE_ARCHIVE_BYTES`` are not loaded whole. One task reads the central directory, then the
    members are distributed across tasks and fetched by byte range. This requires a file system in ``RANGED_SCHEMES``.
    """
    files = _read_binary_files(spark, folder, "*.zip")
    can_seek = (
        Location(spark, folder).absolute().uri.partition(":")[0] in RANGED_SCHEMES
    )
    is_large = (F.col("length") > WHOLE_ARCHIVE_BYTES) & can_seek
    small_zips, large_zips = (
        files.filter(condition).selectExpr(*_ARCHIVE)
        for condition in (~is_large, is_large)
    )
    return extract_archive_members(small_zips, unpack).unionByName(
        _extract_members_by_range(large_zips, unpack)
    )


def read_loose_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the standalone workbook files under a folder."""
    files = _read_binary_files(spark, folder, "*.{xlsx,xls}")
    columns = [
        "bigint(null) as archive_id",
        "path as member_path",
        "length as size_bytes",
        "content",
    ]
    return files.selectExpr(*columns).selectExpr("*", _FILE_NAME)


def extract_archive_members(
    archives: DataFrame, unpack: tuple[str, ...] = WORKBOOK_SUFFIXES
) -> DataFrame:
    """Return one row per file in each archive. ``content`` is populated only for files with a suffix in ``unpack``.

    An invalid or truncated archive produces one row with a null ``member_path``.
    """

    def read_members(zip_bytes: bytes | None) -> Iterator[tuple[dict, int]]:
        archive = _open_zip_if_complete(io.BytesIO(zip_bytes))
        return (
            _read_member(archive, number, unpack)
            for number in _list_member_indices(archive)
        )

    zip_files = archives.select("archive_id", "zip_bytes")
    key = "archive_id" if unpack else None
    if unpack:
        # With so few rows, a scan may put all archives in one partition. Listing alone doesn't justify a shuffle.
        zip_files = zip_files.repartition(task_count(archives.sparkSession), key)
    return expand_files(
        zip_files, "zip_bytes", read_members, _MEMBER_COLUMNS, one_at_a_time=key
    ).selectExpr("*", _FILE_NAME)


def listed_tables(content: bytes | None) -> list[str]:
    """Return a workbook's table names, or an empty list if it is corrupt."""
    try:
        return Workbook(content).table_names()
    except CORRUPT_WORKBOOK_ERRORS:
        return []


def _extract_members_by_range(
    archives: DataFrame, unpack: tuple[str, ...]
) -> DataFrame:
    archive_cache = {}

    def get_archive(path: str) -> ZipFile | None:
        if path not in archive_cache:
            archive_cache.clear()
            archive_cache[path] = _open_zip_if_complete(RemoteFile(path))
        return archive_cache[path]

    def list_members(path: str) -> Iterator[tuple[dict, int]]:
        return (
            ({"path": path, "member_no": number}, len(path))
            for number in _list_member_indices(get_archive(path))
        )

    def fetch_member(path: str, number: int | None) -> Iterator[tuple[dict, int]]:
        yield _read_member(get_archive(path), number, unpack)

    paths = archives.select("archive_id", "archive_name")
    listing = expand_files(
        paths, "archive_name", list_members, "path string, member_no int"
    )
    repartitioned = listing.repartition(
        task_count(archives.sparkSession)
    ).sortWithinPartitions("path", "member_no")
    members = expand_files(
        repartitioned, "path", fetch_member, _MEMBER_COLUMNS, "member_no"
    )
    return members.selectExpr("* except (member_no)", _FILE_NAME)


class RemoteFile(io.RawIOBase):
    """A file backed by range reads. Read errors must fail the task and never be mistaken for a corrupt archive."""

    def __init__(self, path: str):
        scheme, host, file_path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", path
        ).groups()
        fs, file_path = FileSystem.from_uri(
            f"{RANGED_SCHEMES[scheme]}://{host or ''}{quote(file_path)}"
        )
        self._file = file = fs.open_input_file(file_path)
        self.seek = file.seek
        self.tell = file.tell
        self.seekable = file.seekable
        self.readable = file.readable

    def readinto(self, buffer: bytearray) -> int:
        try:
            return (
                self._file.readinto(buffer)
                if self._file.tell() < self._file.size()
                else 0
            )
        except OSError as error:
            raise FileReadError(str(error)) from error


def _open_zip_if_complete(file: BinaryIO) -> ZipFile | None:
    starts_with_member = file.read(4) == b"PK\x03\x04"
    try:
        archive = ZipFile(file, metadata_encoding="utf-8")
    except ZIP_ERRORS:
        return None
    # Workbooks are ZIP files too, so the central directory found in a truncated archive may belong to a workbook.
    first_offset = min(
        (member.header_offset for member in archive.infolist()), default=0
    )
    return None if first_offset and starts_with_member else archive


def _list_member_indices(archive: ZipFile | None) -> list[int | None]:
    return (
        [
            number
            for number, member in enumerate(archive.infolist())
            if not member.is_dir()
        ]
        if archive
        else [None]
    )


def _read_member(
    archive: ZipFile | None, number: int | None, unpack: tuple[str, ...]
) -> tuple[dict, int]:
    if number is None:
        return {}, 0
    member: ZipInfo = archive.infolist()[number]
    try:
        content = archive.read(member) if member.filename.endswith(unpack) else None
    except ZIP_ERRORS:
        content = None
    record = {
        "member_path": member.filename,
        "size_bytes": member.file_size,
        "content": content,
    }
    return record | {"listed_tables": listed_tables(content)}, len(
        content or member.filename
    )


def _read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read binary files matching ``pattern`` and coalesce partitions based on their total size.

    Spark would otherwise start a task for every few dozen files, however small, which costs more than reading them.
    """
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    num_tasks = task_count(spark)
    total_bytes = (
        files.coalesce(num_tasks).agg(F.zeroifnull(F.sum("length"))).first()[0]
    )
    return files.coalesce(max(num_tasks, total_bytes // FILE_BYTES_PER_TASK))
