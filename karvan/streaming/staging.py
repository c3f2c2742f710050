"""Streaming ingestion into staging tables. Each micro-batch is a separate batch in both staging and the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from karvan.jobs.feeds import DELIVERIES, FACTORY_INVENTORY, Feed
from karvan.jobs.publishing import stage_batch, with_staging_columns
from karvan.operators import delivery_sheets, extracts
from karvan.operators.ledger import SUCCESS
from karvan.runtime import materialize, create_report_df
from karvan.schemas import TABLE_SCHEMAS
from karvan.sources.archives import extract_archive_members
from karvan.sources.warehouse import Warehouse
from karvan.sources.workbooks import FILE
from karvan.streaming.sinks import (
    UpsertTable,
    bind_to_checkpoint,
    is_increment_committed,
    start_stream,
)


def stream_factory_staging(
    inventory: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage factory stock on arrival rather than by event date, so late-arriving rows are not lost."""
    stock_df = extracts.factory_stock(inventory)
    _prepare_staging_table(warehouse, FACTORY_INVENTORY, stock_df, "factory_staging")

    def write_batch(rows: DataFrame, increment: int) -> None:
        _stage_increment(warehouse, FACTORY_INVENTORY, rows, increment)

    return start_stream(stock_df, warehouse, "factory_staging", write_batch, every)


def get_skipped_files_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of archives and files skipped by ``stream_delivery_staging``, each with its ``outcome``."""
    return UpsertTable.latest_per_key(warehouse.table("cur_skipped_files"), FILE)


def stream_delivery_staging(
    archives_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append deliveries from new archives to staging and record unusable files (see ``get_skipped_files_table``)."""
    empty_df = create_report_df(
        warehouse.spark, [], f"archive_id bigint, {TABLE_SCHEMAS['stg_deliveries']}"
    )
    _prepare_staging_table(
        warehouse,
        DELIVERIES,
        empty_df.drop("batch_id", "ingested_at"),
        "delivery_staging",
    )

    def write_batch(batch_df: DataFrame, increment: int) -> None:
        parsed_df = materialize(
            delivery_sheets.read_deliveries(
                delivery_sheets.find_delivery_files(extract_archive_members(batch_df))
            )
        )
        skipped_df = (
            delivery_sheets.build_load_report(parsed_df)
            .filter("outcome != 'loaded'")
            .drop("staged_rows")
        )
        get_skipped_files_table(warehouse).upsert(skipped_df, increment)
        _stage_increment(
            warehouse, DELIVERIES, delivery_sheets.deliveries(parsed_df), increment
        )

    return start_stream(archives_df, warehouse, "delivery_staging", write_batch, every)


def _prepare_staging_table(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, stream_name: str
) -> None:
    staging = warehouse.table(feed.staging_table)
    if not staging.exists():
        staging.create(with_staging_columns(rows, 0, feed.source_table).schema)
    bind_to_checkpoint(staging, warehouse, stream_name)


def _stage_increment(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, increment: int
) -> None:
    staging = warehouse.table(feed.staging_table)
    ledger = warehouse.ledger
    if not is_increment_committed(staging, increment):
        batch_id = ledger.start(
            feed.batch_type, triggered_by=f"stream increment {increment}"
        )
        with ledger.recording_failure(batch_id):
            stage_batch(
                staging,
                rows,
                batch_id,
                feed.source_table,
                increment=increment,
                increment_batch=batch_id,
            )
    # Run this on replay too, since the failure may have occurred between the staging commit and this call.
    ledger.finish(staging.version().notes["increment_batch"], SUCCESS, "OK")
