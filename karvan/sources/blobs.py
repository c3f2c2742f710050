"""Expand rows of binary file content into the records they contain, on the executors."""

import lzma
import zlib
from collections.abc import Callable, Iterable, Iterator
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Exceptions raised when extracting a corrupt, encrypted or unsupported ZIP file.
ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    zlib.error,
)

_BATCH_BYTES = 2 << 20


def expand_files(
    files_df: DataFrame,
    content_col: str,
    parse: Callable[..., Iterable[tuple[dict, int]]],
    schema: str,
    *arg_cols: str,
    one_at_a_time: str | None = None,
) -> DataFrame:
    """Replace the binary column ``content_col`` with the records that ``parse`` extracts from it.

    ``parse`` receives the bytes and the values of ``arg_cols``, and yields each record (matching ``schema``) with its
    approximate size. Records are emitted in batches of a few megabytes, so a task never buffers a large file's output.

    By default, Spark passes Python as many of a task's files as fit in an Arrow batch. Set ``one_at_a_time`` to the
    file ID column to pass each file separately.
    """
    passthrough_fields = [
        field for field in files_df.schema if field.name != content_col
    ]
    record_schema = StructType.fromDDL(schema)
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(record_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, records in _batch_records_by_size(
                batch.select([content_col, *arg_cols]), parse
            ):
                passthrough = batch.select(passthrough_cols).take(row_indices)
                parsed = pa.RecordBatch.from_pylist(records, arrow_schema)
                yield pa.record_batch(
                    passthrough.columns + parsed.columns,
                    passthrough_cols + arrow_schema.names,
                )

    apply_fn = (
        files_df.groupBy(one_at_a_time).applyInArrow
        if one_at_a_time
        else files_df.mapInArrow
    )
    return apply_fn(
        expand_batches, StructType([*passthrough_fields, *record_schema]).toNullable()
    )


def _batch_records_by_size(
    args_batch: pa.RecordBatch, parse: Callable
) -> Iterator[tuple[list[int], list[dict]]]:
    row_indices, records, total_bytes = [], [], 0
    for row_index, values in enumerate(zip(*args_batch.columns)):
        for record, size in parse(*(value.as_py() for value in values)):
            row_indices.append(row_index)
            records.append(record)
            if (total_bytes := total_bytes + size) >= _BATCH_BYTES:
                yield row_indices, records
                row_indices, records, total_bytes = [], [], 0
    if records:
        yield row_indices, records
