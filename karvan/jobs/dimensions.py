"""Copy dimension tables from a source system into the warehouse."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame

from karvan.errors import ConfigurationError, SchemaError
from karvan.jobs.publishing import merge_into
from karvan.operators.integrity import require_equal_counts
from karvan.runtime import run_concurrently
from karvan.sources.inputs import Inputs, conform_to_schema
from karvan.sources.tables import Table
from karvan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Content(StrEnum):
    """Whether to copy a table's schema, its data or both."""

    SCHEMA = "schema"
    DATA = "data"
    BOTH = "both"


class IfExists(StrEnum):
    """Action to take when the target already exists or, when copying data, is not empty."""

    SKIP = "skip"
    REFUSE = "refuse"
    TRUNCATE = "truncate"
    DROP = "drop"
    MERGE = "merge"


@dataclass(frozen=True)
class CopyResult:
    """Result of copying one table: created, copied, merged, skipped, refused or failed."""

    table_name: str
    outcome: str
    source_rows: int | None = None
    target_rows: int | None = None


def list_tables(inputs: Inputs, *patterns: str) -> dict[str, int]:
    """Return the row count of each table that matches any of the given names or glob patterns."""
    names = (
        name
        for name in sorted(inputs)
        if any(fnmatchcase(name, pattern) for pattern in patterns)
    )
    return {name: inputs[name].count() for name in names}


def copy_tables(
    inputs: Inputs,
    warehouse: Warehouse,
    table_names: Iterable[str],
    mode: Content = Content.BOTH,
    if_exists: IfExists = IfExists.SKIP,
    merge_keys: Mapping[str, Sequence[str]] | None = None,
) -> list[CopyResult]:
    """Copy tables concurrently. A failed copy is reported and doesn't stop the others.

    Truncating preserves the target schema; dropping replaces it with the source schema. A merge matches rows on the
    table's ``merge_keys``, which default to its first column.
    """
    mode, if_exists = Content(mode), IfExists(if_exists)
    if mode == Content.SCHEMA and if_exists in (IfExists.TRUNCATE, IfExists.MERGE):
        raise ConfigurationError(f"A copy of the schema alone cannot {if_exists} rows")

    def try_copy_table(name: str) -> CopyResult:
        try:
            source = inputs[name]
            keys = (merge_keys or {}).get(name, source.columns[:1])
            return _copy_table(source, warehouse.table(name), mode, if_exists, keys)
        except Exception as error:
            log.error("Copying %s failed: %s", name, error)
            return CopyResult(name, "failed")

    return run_concurrently(
        warehouse.spark, [partial(try_copy_table, name) for name in table_names]
    )


def _copy_table(
    source: DataFrame,
    target: Table,
    mode: Content,
    if_exists: IfExists,
    keys: Sequence[str],
) -> CopyResult:
    if mode == Content.DATA and not target.exists():
        raise SchemaError(f"{target.name} doesn't exist; copy its schema first")
    source_count = source.count()
    make_result = partial(CopyResult, target.name, source_rows=source_count)

    if target.exists() and if_exists != IfExists.DROP:
        existing_df = target.read()
        if if_exists == IfExists.MERGE:
            return make_result(
                "merged",
                target_rows=merge_into(target, source, keys, keep=())[1].count(),
            )
        if if_exists != IfExists.TRUNCATE and (
            (existing_count := existing_df.count()) or mode == Content.SCHEMA
        ):
            return make_result(
                "skipped" if if_exists == IfExists.SKIP else "refused",
                target_rows=existing_count,
            )
        source = conform_to_schema(source, existing_df.schema)
    if mode == Content.SCHEMA:
        target.create(source.schema)
        return make_result("created", target_rows=0)

    def validate_row_count(written_df: DataFrame) -> int:
        target_count = written_df.count()
        require_equal_counts(source=source_count, target=target_count)
        return target_count

    return make_result("copied", target_rows=target.replace(source, validate_row_count))
