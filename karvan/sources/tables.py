"""Versioned Parquet tables updated with the write-audit-publish pattern.

Overwriting a Parquet folder deletes the old data before the new data is complete. Instead, each write goes to a new
folder. Once that passes its audit, a small version file records which folders make up the table. A failed job
therefore leaves the table unchanged, and readers never see a partial write.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from karvan.errors import TableNotFoundError
from karvan.runtime import create_report_df
from karvan.sources.files import Location, NumberedFileLog

BASE_LABEL = "base"

_LABEL_COLUMN = "part_label"

type Audit[T] = Callable[[DataFrame], T]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: partition folders by label, plus any writer-supplied metadata in ``notes``.

    Folders the table owns use relative paths, so the table can be moved. Adopted data uses absolute paths.
    """

    number: int = 0
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned, single-writer table. A concurrent writer fails with ``FileExistsError``."""

    def __init__(self, folder: Location):
        self._folder, self._prefix = folder, "rows"
        self._versions = NumberedFileLog(
            folder, "version-{:012d}.json".format, "version-*.json"
        )
        self.spark = folder.spark
        self.name = folder.name

    def version(self) -> TableVersion:
        latest = self._versions.last()
        return (
            TableVersion(**json.loads(self._versions[latest].read_text()))
            if latest
            else TableVersion()
        )

    def exists(self) -> bool:
        return self._versions.last() > 0

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the given partitions. Later commits don't affect the result."""
        version = self.version()
        if not version.number:
            raise TableNotFoundError(f"The table {self._folder.uri} doesn't exist")
        selected_paths = [
            path
            for label, path in version.parts.items()
            if labels is None or label in labels
        ]
        paths = [
            (self._folder / path).uri if path.startswith("rows-") else path
            for path in selected_paths
        ]
        schema = StructType.fromJson(version.schema)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_report_df(self.spark, [], schema)
        )

    def create(
        self, schema: StructType, existing_path: str | None = None, **notes
    ) -> None:
        """Create or reset the table, either empty or as a shallow clone of the Parquet data at ``existing_path``.

        The source files are referenced rather than copied, and writes to this table never modify them.
        """
        self._publish(
            self.version(),
            schema,
            {BASE_LABEL: existing_path} if existing_path else {},
            notes,
        )

    def replace[T](
        self,
        rows: DataFrame,
        audit: Audit[T] | None = None,
        label: str = BASE_LABEL,
        hidden: Collection[str] = (),
        **notes,
    ) -> T:
        """Overwrite the table with ``rows`` unless ``audit`` raises on the written data. Return the audit result.

        The ``hidden`` columns are visible to the audit but excluded from the table schema.
        """
        current = self.version()
        path, audit_result = self._write(rows, audit)
        schema = StructType(
            [column for column in rows.schema if column.name not in hidden]
        )
        self._publish(current, schema, {label: path}, current.notes | notes)
        return audit_result

    def put[T](
        self, label: str, rows: DataFrame, audit: Audit[T] | None = None, **notes
    ) -> T:
        """Add or overwrite the partition ``label`` with ``rows``, merging any new columns into the schema."""
        current = self.version()
        path, audit_result = self._write(rows, audit)
        old_schema = StructType.fromJson(current.schema)
        schema = StructType(
            [
                *old_schema,
                *(
                    column
                    for column in rows.schema
                    if column.name not in old_schema.names
                ),
            ]
        )
        self._publish(
            current, schema, current.parts | {label: path}, current.notes | notes
        )
        return audit_result

    def exchange[T](
        self,
        labels: Collection[str],
        rows: DataFrame,
        label_expr: Column,
        audit: Audit[T] | None = None,
        **notes,
    ) -> T:
        """Replace the given partitions with ``rows``, partitioned by ``label_expr``. The schema is unchanged."""
        current = self.version()
        path, audit_result = self._write(rows, audit, label_expr)
        new_parts = {
            unquote(name.partition("=")[2]): f"{path}/{name}"
            for name in (self._folder / path).names("*=*")
        }
        retained_parts = {
            label: path for label, path in current.parts.items() if label not in labels
        }
        self._publish(
            current,
            StructType.fromJson(current.schema),
            retained_parts | new_parts,
            current.notes | notes,
        )
        return audit_result

    def drop_parts(self, labels: Collection[str], **notes) -> None:
        """Drop the given partitions without reading or rewriting the others."""
        current = self.version()
        retained_parts = {
            label: path for label, path in current.parts.items() if label not in labels
        }
        if (retained_parts, current.notes | notes) != (current.parts, current.notes):
            self._publish(
                current,
                StructType.fromJson(current.schema),
                retained_parts,
                current.notes | notes,
            )

    def annotate(self, **notes) -> None:
        """Update the ``notes`` metadata without changing any data."""
        self.drop_parts((), **notes)

    def write_report(self, **metrics) -> None:
        """Write metrics for the latest commit to a JSON file under ``reports``, named after the version number."""
        report_file = self._folder / f"reports/{self._versions.last():012d}.json"
        report_file.write_text(json.dumps({"table": self.name, **metrics}, default=str))

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference. A retention job may delete them while the table is idle."""
        referenced = {path.partition("/")[0] for path in self.version().parts.values()}
        return [
            (self._folder / name).uri
            for name in self._folder.names("rows-*")
            if name not in referenced
        ]

    def _write[T](
        self, rows: DataFrame, audit: Audit[T] | None, label_expr: Column | None = None
    ) -> tuple[str, T]:
        output_folder = self._folder.new_folder(self._prefix)
        partition_cols = {} if label_expr is None else {_LABEL_COLUMN: label_expr}
        try:
            self._save(
                rows.withColumns(partition_cols), output_folder.uri, *partition_cols
            )
            written_df = self.spark.read.schema(rows.schema).parquet(
                output_folder.uri, recursiveFileLookup=True
            )
            return output_folder.name, audit(written_df) if audit else None
        except Exception:
            output_folder.remove()
            raise

    def _save(self, rows: DataFrame, path: str, *folder_per: str) -> None:
        rows.write.partitionBy(*folder_per).parquet(path)

    def _publish(
        self, base_version: TableVersion, schema: StructType, parts: dict, notes: dict
    ) -> None:
        new_version = TableVersion(
            base_version.number + 1, schema.jsonValue(), parts, notes
        )
        self._versions.create(new_version.number, json.dumps(asdict(new_version)))
