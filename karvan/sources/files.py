"""Read and write small control files, such as manifests, on any file system that Spark supports."""

import re
import threading
import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_file_naming_lock = threading.Lock()


class Location:
    """A file or folder path. Not used for table data I/O, which Spark handles directly."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self.name = self.uri.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "Location":
        """Return the fully qualified location (scheme and absolute path), which resolves the same in every process."""
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def listing_digest(self) -> str:
        """Return a checksum of the paths, sizes and modification times of all files, listed recursively by Spark."""
        files_df = self.spark.read.load(
            self.uri, format="binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        ).first()[0]

    def _matches(self, pattern: str):
        glob_location = self / pattern
        return glob_location._fs.globStatus(glob_location._path) or []

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def find(self, pattern: str) -> list[str]:
        """Return the full paths under this folder that match a glob pattern, which may span several levels."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the glob matches without fetching their names from the JVM."""
        return len(self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write this file, overwriting any existing content."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if another writer created it first."""
        temp_file = OwnLocation(
            self.spark, f"{self.uri.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        try:
            temp_file.move_to(self)
        except FileExistsError:
            temp_file.remove()
            raise

    def new_folder(self, prefix: str) -> "OwnLocation":
        """Return a unique subfolder location without creating it."""
        return OwnLocation(self.spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")


class OwnLocation(Location):
    """A location whose name was generated by this run. Only these locations can be moved or deleted."""

    def move_to(self, target: Location) -> None:
        """Rename to the final path ``target``. Raise ``FileExistsError`` if another writer created it first."""
        with _file_naming_lock:
            if target.exists() or not self._fs.rename(self._path, target._path):
                raise FileExistsError(target.uri)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class NumberedFileLog:
    """A log of sequentially numbered files. A hint file locates the latest one without a directory listing."""

    def __init__(
        self, folder: Location, format_name: Callable[[int], str], pattern: str
    ):
        self._folder = folder
        self._name_of = format_name
        self._pattern = pattern
        self._hint = folder / "_last"

    def __getitem__(self, number: int) -> Location:
        return self._folder / self._name_of(number)

    def last(self, at_least: int = 0) -> int:
        """Return the highest sequence number in use.

        The hint may be stale. The folder is only listed if the hint is missing or invalid.
        """
        number = None
        with suppress(Py4JJavaError, ValueError):
            number = int(self._hint.read_text()) if self._hint.exists() else None
        if number is None or not self[number].exists():
            number = int(
                re.search(r"\d+", self._folder.last_name(self._pattern) or "0")[0]
            )
        number = max(number, at_least)
        while self[number + 1].exists():
            number += 1
        return number

    def create(self, number: int, text: str) -> None:
        """Add a file to the log. Raise ``FileExistsError`` if another writer already used the sequence number."""
        self[number].create_text(text)
        with suppress(Py4JJavaError):
            self._hint.write_text(f"{number:019d}")
