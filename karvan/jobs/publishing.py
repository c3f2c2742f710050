"""Audited writes to staging and snapshot tables."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.extracts import get_high_water_mark
from karvan.operators.integrity import (
    observe_row_count,
    require_equal_counts,
    require_key,
)
from karvan.operators.joins import salted_join
from karvan.operators.merge import (
    INSERT,
    KEEP,
    TOMBSTONE_COLUMN,
    regrain_snapshot,
    upsert,
)
from karvan.operators.reshape import union_by_name
from karvan.runtime import run_concurrently, materialize, create_report_df, task_count
from karvan.sources.buckets import BucketedTableView, BucketSpec
from karvan.sources.inputs import conform_to_schema
from karvan.sources.tables import BASE_LABEL, Audit, Table

ROWS_PER_BUCKET = 2_000_000

# After a merge or purge, a snapshot no longer represents the date it was published for, so reset its metadata.
_UNDATED = {"published_for": None, "last_batch_id": None}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangeCounts:
    """The number of rows inserted and updated by a publish or merge."""

    inserted_count: int = 0
    updated_count: int = 0

    @property
    def total_count(self) -> int:
        return self.inserted_count + self.updated_count


def read_staged_batch(staging: Table, batch_id: int) -> DataFrame:
    """Read a batch's staged rows. Only its own partition is scanned, unless the batch came from an adopted table."""
    label = str(batch_id) if str(batch_id) in staging.version().parts else BASE_LABEL
    return staging.read([label]).filter(F.col("batch_id") == batch_id)


def with_staging_columns(
    rows: DataFrame, batch_id: int, source_table: str
) -> DataFrame:
    """Add the ``batch_id``, ``ingested_at`` and ``source_table`` audit columns."""
    return rows.withColumns(
        {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "ingested_at": F.lit(datetime.now(UTC)),
            "source_table": F.lit(source_table),
        }
    )


def stage_batch(
    staging: Table,
    rows: DataFrame,
    batch_id: int,
    source_table: str,
    *,
    replace_all: bool = False,
    expected_rows: int | None = None,
    verify: Audit[int] | None = None,
    **metadata,
) -> int:
    """Stage ``rows``, overwriting the batch's previous rows or, with ``replace_all``, the table. Returns the row count.

    The batch is committed only if the written row count equals ``expected_rows``, which defaults to the input count.
    ``verify`` overrides that check: it receives the written rows, and either raises or returns their count.
    """
    batch_df, get_input_count = observe_row_count(
        with_staging_columns(rows, batch_id, source_table)
    )

    def verify_row_count(written_df: DataFrame) -> int:
        expected_count = get_input_count() if expected_rows is None else expected_rows
        require_equal_counts(extract=expected_count, staging=written_df.count())
        return expected_count

    verify = verify or verify_row_count
    if replace_all:
        return staging.replace(batch_df, verify, str(batch_id), **metadata)
    adopted_through = staging.version().notes.get("adopted_through")
    if adopted_through is not None and batch_id <= adopted_through:
        # The batch's previous rows may be in the adopted data rather than in their own partition.
        purge_batch(staging, batch_id)
    return staging.put(str(batch_id), batch_df, verify, **metadata)


def latest_dates(staging: Table) -> dict[str, date]:
    """Return the latest date in each staging partition that has one. Cached in table metadata to avoid rescans."""
    version = staging.version()
    cached_dates = version.notes.get("latest_dates", {})
    max_dates = {label: cached_dates.get(path) for label, path in version.parts.items()}
    uncached_labels = {
        label for label, path in version.parts.items() if path not in cached_dates
    }
    if BASE_LABEL in uncached_labels:
        max_dates[BASE_LABEL] = get_high_water_mark(staging.read([BASE_LABEL]))
    if batch_labels := uncached_labels - {BASE_LABEL}:
        by_label = staging.read(batch_labels).groupBy(F.col("batch_id").cast("string"))
        max_dates |= dict(by_label.agg(F.max("as_of_datetime")).collect())
    if uncached_labels:
        staging.annotate(
            latest_dates={
                version.parts[label]: day and str(day)
                for label, day in max_dates.items()
            }
        )
    return {
        label: date.fromisoformat(str(day)) for label, day in max_dates.items() if day
    }


def publish_snapshot(
    snapshot: Table,
    rows: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    day: date | None,
) -> ChangeCounts:
    """Overwrite a snapshot with ``rows``, rejecting null or duplicate keys. Only plans for ``day`` may then use it."""
    audit_columns = {
        "batch_id": F.lit(batch_id).cast("bigint"),
        "created_at": F.lit(datetime.now(UTC)),
    }
    metadata = {"published_for": day and str(day), "last_batch_id": None}
    row_count = snapshot.replace(
        rows.withColumns(audit_columns), partial(require_key, keys=keys), **metadata
    )
    return _log_changes(
        snapshot, ChangeCounts(row_count), batch_id=batch_id, snapshot_date=day
    )


def last_batch_id(table: Table) -> int:
    """Return the maximum ``batch_id`` in a snapshot table, or 0. Scans the table only if its metadata lacks the value."""
    return (
        table.version().notes.get("last_batch_id")
        or table.read().agg(F.max("batch_id")).first()[0]
        or 0
    )


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    keep: Collection[str] = ("created_at",),
    partition_by: str | None = None,
    withdrawn: DataFrame | None = None,
) -> tuple[ChangeCounts, DataFrame]:
    """Upsert ``source`` into ``table``. Returns the change counts, and the table with each row's ``action``.

    With ``partition_by``, a low-cardinality key such as the date, only partitions present in the source are joined and
    rewritten. Each partition is bucketed by key, so only the source is shuffled. A table that doesn't have this layout
    yet, or has outgrown its bucket count, is repartitioned once in the same pass. A source with null or duplicate keys
    is rejected, leaving the table unchanged. Keys in ``withdrawn`` are deleted in the same commit, unless they also
    appear in the source.
    """
    if partition_by not in (None, *keys):
        raise ConfigurationError(f"{partition_by} must be one of the keys {list(keys)}")
    target = table.read()
    source = conform_to_schema(source, target.schema)
    if withdrawn is not None:
        source = union_by_name(
            source,
            conform_to_schema(withdrawn, target.select(*keys).schema).withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            ),
        )

    def verify(written_df: DataFrame) -> tuple[ChangeCounts, DataFrame]:
        validate_keys = partial(
            require_key, written_df.filter(F.col("action") != KEEP), keys
        )
        num_changed, num_inserted = run_concurrently(
            table.spark,
            [validate_keys, written_df.filter(F.col("action") == INSERT).count],
        )
        return ChangeCounts(num_inserted, num_changed - num_inserted), written_df

    if partition_by is None:
        changes, result_df = table.replace(
            upsert(target, source, keys, keep), verify, hidden=["action"], **_UNDATED
        )
        return _log_changes(table, changes), result_df

    source = materialize(source)
    label_col = _build_partition_label(partition_by)
    version = table.version()
    source_counts = dict(source.groupBy(label_col).count().collect())
    min_buckets = (
        1 << (max(source_counts.values(), default=0) // ROWS_PER_BUCKET).bit_length()
    )
    bucket_spec = BucketSpec(keys, max(min_buckets, version.notes.get("buckets", 1)))
    bucketed_view = BucketedTableView(table, bucket_spec)
    affected_parts = {
        part
        for part in version.parts
        if part in source_counts or not part.startswith(f"{partition_by}=")
    }
    unchanged_df = table.read(version.parts.keys() - affected_parts).withColumn(
        "action", F.lit(KEEP)
    )
    if (existing_df := bucketed_view.read_buckets(affected_parts)) is not None:
        merged_df = upsert(existing_df, bucket_spec.deal(source), keys, keep)
    else:
        partition_exprs = partition_by, F.pmod(F.hash(*keys), F.lit(bucket_spec.count))
        merged_df = upsert(table.read(affected_parts), source, keys, keep).repartition(
            task_count(table.spark), *partition_exprs
        )
    changes, result_df = bucketed_view.exchange(
        affected_parts,
        merged_df,
        label_col,
        verify,
        buckets=bucket_spec.count,
        **_UNDATED,
    )
    return _log_changes(table, changes), result_df.unionByName(unchanged_df)


def migrate_grain(snapshot: Table, keys: Sequence[str]) -> bool:
    """Rewrite a stock snapshot at a coarser or finer grain. Returns False if it is already at that grain."""
    snapshot_df = snapshot.read()
    migrated_df = regrain_snapshot(snapshot_df, keys)
    if set(migrated_df.columns) == set(snapshot_df.columns):
        return False
    snapshot.replace(migrated_df)
    return True


def purge_batch(table: Table, batch_id: int) -> None:
    """Delete a batch's rows from a staging or snapshot table."""
    table.drop_parts([str(batch_id)])
    is_in_batch = F.col("batch_id") == batch_id
    _purge_shared_partitions(
        table, lambda df: df.filter(is_in_batch), lambda df: df.filter(~is_in_batch)
    )


def purge_batches(
    tables: Sequence[Table], batches: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Delete the rows of every ``batch_id`` in ``batches`` from the tables, and verify that none remain.

    Returns one row per table and batch with ``purged``, ``rows_before`` and ``rows_after``. A ``dry_run`` reports
    the expected counts without deleting anything.
    """
    purge_ids_df = materialize(batches.select("batch_id").distinct())

    def count_rows_by_batch(count_col: str) -> DataFrame:
        table_dfs = (
            table.read().select(F.lit(table.name).alias("table_name"), "batch_id")
            for table in tables
        )
        union_df = union_by_name(
            create_report_df(
                batches.sparkSession, [], "table_name string, batch_id bigint"
            ),
            *table_dfs,
        )
        return union_df.groupBy("table_name", "batch_id").agg(
            F.count("*").alias(count_col)
        )

    flagged_df = count_rows_by_batch("rows_before").join(
        purge_ids_df.selectExpr("*", "true as purged"), "batch_id", "left"
    )
    preview_df = flagged_df.selectExpr(
        "table_name", "batch_id", "purged is true as purged", "rows_before"
    )
    if dry_run:
        return preview_df.selectExpr("*", "if(purged, 0, rows_before) as rows_after")

    def filter_matching(df: DataFrame) -> DataFrame:
        return df.join(purge_ids_df, "batch_id")

    def purge_table(table: Table) -> None:
        if batch_partitions := [
            {"batch_id": int(label)}
            for label in table.version().parts
            if not _is_shared_partition(label)
        ]:
            matched_df = filter_matching(
                create_report_df(table.spark, batch_partitions, "batch_id bigint")
            )
            table.drop_parts({str(row.batch_id) for row in matched_df.collect()})
        _purge_shared_partitions(
            table,
            filter_matching,
            lambda df: salted_join(df, purge_ids_df, "batch_id", "left_anti"),
        )

    run_concurrently(
        batches.sparkSession, [partial(purge_table, table) for table in tables]
    )
    counts_after_df = materialize(count_rows_by_batch("rows_after"))
    require_equal_counts(
        expected=0, batches_left_behind=filter_matching(counts_after_df).count()
    )
    return preview_df.join(counts_after_df, ["table_name", "batch_id"], "left").fillna(
        {"rows_after": 0}
    )


def _purge_shared_partitions(
    table: Table,
    filter_matching: Callable[[DataFrame], DataFrame],
    filter_retained: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the multi-batch partitions that contain a batch being purged."""
    if shared_labels := [
        label for label in table.version().parts if _is_shared_partition(label)
    ]:
        label = (
            F.lit(BASE_LABEL)
            if shared_labels == [BASE_LABEL]
            else _build_partition_label(shared_labels[0].partition("=")[0])
        )
        batches_df = (
            table.read(shared_labels).groupBy(label.alias("label"), "batch_id").count()
        )
        if affected_parts := [
            row.label
            for row in filter_matching(batches_df).select("label").distinct().collect()
        ]:
            table.exchange(
                affected_parts,
                filter_retained(table.read(affected_parts)),
                label,
                **_UNDATED,
            )


def _is_shared_partition(label: str) -> bool:
    return label == BASE_LABEL or "=" in label


def _build_partition_label(column: str) -> Column:
    return F.concat(
        F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit(""))
    )


def _log_changes(table: Table, changes: ChangeCounts, **context) -> ChangeCounts:
    counts = asdict(changes) | {"total_count": changes.total_count}
    table.write_report(**context, **counts)
    log.info(
        "%s: %d rows inserted, %d updated, %d in total", table.name, *counts.values()
    )
    return changes
