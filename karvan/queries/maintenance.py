"""Table maintenance. Each query modifies its own copy of the tables, in the warehouse at ``warehouse_dir``."""

import logging
from dataclasses import asdict
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.jobs.dimensions import Content, IfExists, copy_tables, list_tables
from karvan.jobs.feeds import FACTORY_INVENTORY
from karvan.jobs.history import correct_history
from karvan.jobs.loads import purge_inconsistent_batches, clear_superseded_batches
from karvan.jobs.publishing import (
    last_batch_id,
    merge_into,
    migrate_grain,
    purge_batches,
)
from karvan.operators import extracts
from karvan.operators.inventory import daily_factory_stock
from karvan.operators.ledger import FAILED, INTERRUPTED_MESSAGE, find_unfinished_batches
from karvan.queries import SNAPSHOT_DATE
from karvan.runtime import create_report_df
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Time of day used for ``created_at`` on rows merged into the stock history.
MORNING_LOAD = time(6, tzinfo=UTC)

_FACTORY_TABLES = (FACTORY_INVENTORY.staging_table, FACTORY_INVENTORY.snapshot_table)
# Populate an empty warehouse, then repeat the copy under each ``IfExists`` policy.
_COPY_RUNS = (
    (Content.SCHEMA, IfExists.REFUSE),
    (Content.DATA, IfExists.REFUSE),
    (Content.SCHEMA, IfExists.SKIP),
    (Content.DATA, IfExists.REFUSE),
    (Content.DATA, IfExists.TRUNCATE),
    (Content.BOTH, IfExists.DROP),
)


def copy_dimensions(
    spark: SparkSession,
    data_dir: str,
    pattern: str = "dim_*",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Copy the dimension tables to a new warehouse, schema first, then repeat under each ``IfExists`` policy."""
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    tables = list_tables(inputs, pattern)
    log.info("Rows of the tables to copy: %s", tables)
    results = [
        asdict(result) | {"run_no": run_no}
        for run_no, (copy_mode, if_exists) in enumerate(_COPY_RUNS, 1)
        for result in copy_tables(inputs, warehouse, tables, copy_mode, if_exists)
    ]
    schema = "table_name string, run_no int, outcome string, source_rows bigint, target_rows bigint"
    return create_report_df(spark, results, schema)


def purge_failed_batches(
    spark: SparkSession,
    data_dir: str,
    dry_run: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Purge failed batches from the factory staging and snapshot tables and return row counts before and after."""
    warehouse = _init_factory_warehouse(spark, data_dir, warehouse_dir, "batch_events")
    tables = [
        table for table in map(warehouse.table, _FACTORY_TABLES) if table.exists()
    ]
    return purge_batches(
        tables, warehouse.ledger.states().filter(F.col("status") == FAILED), dry_run
    )


def purge_superseded_batches(
    spark: SparkSession,
    data_dir: str,
    dry_run: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Purge fully superseded factory stock batches from staging and return the superseded row count of every batch."""
    warehouse = _init_factory_warehouse(spark, data_dir, warehouse_dir, "batch_events")
    return clear_superseded_batches(FACTORY_INVENTORY, warehouse, dry_run)


def reconcile_before_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile all landed factory stock batches, purge the inconsistent ones and report which to re-extract."""
    warehouse = _init_factory_warehouse(
        spark, data_dir, warehouse_dir, "batch_events", "extract_manifests"
    )
    return purge_inconsistent_batches(FACTORY_INVENTORY, warehouse)


def migrate_snapshot_grain(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite the per-factory stock history as one row per date and product, and return it."""
    table_name = "snp_factory_inventory"
    history = (
        Warehouse(spark, warehouse_dir)
        .adopt(ParquetFolder(spark, data_dir), table_name)
        .table(table_name)
    )
    migrate_grain(history, ["snapshot_date", "product_id"])
    return history.read()


def upsert_factory_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert daily factory stock into the stock history and return the merged history with each row's ``action``."""
    inputs = ParquetFolder(spark, data_dir)
    table_name = "snp_factory_inventory"
    history = (
        Warehouse(spark, warehouse_dir).adopt(inputs, table_name).table(table_name)
    )
    batch_id = last_batch_id(history) + 1
    merge_keys = ["snapshot_date", "factory_id", "product_id"]
    audit_columns = {
        "batch_id": F.lit(batch_id),
        "created_at": F.lit(datetime.combine(day, MORNING_LOAD)),
    }
    source_df = daily_factory_stock(
        extracts.factory_stock(inputs["inventory_fact"])
    ).withColumns(audit_columns)
    changes, merged_df = merge_into(
        history, source_df, merge_keys, partition_by="snapshot_date"
    )
    if changes.total_count:
        history.annotate(last_batch_id=batch_id)
    return merged_df


def correct_stock_history(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    dry_run: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Apply late-arriving, corrected and deleted factory stock rows to dates already published in the stock history.

    Returns each changed row with its ``action``, ``published_qty`` and ``source_qty``.
    """
    inputs = ParquetFolder(spark, data_dir)
    table_name = "snp_factory_inventory"
    history = (
        Warehouse(spark, warehouse_dir).adopt(inputs, table_name).table(table_name)
    )
    source_df = daily_factory_stock(extracts.factory_stock(inputs["inventory_fact"]))
    now = datetime.combine(day, MORNING_LOAD)
    diff_df = correct_history(
        history,
        source_df,
        ["snapshot_date", "factory_id"],
        ["product_id"],
        now,
        dry_run,
    )
    return diff_df.selectExpr(
        "* except (old, new)",
        "old.on_hand_qty as published_qty",
        "new.on_hand_qty as source_qty",
    )


def close_interrupted_batches(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    max_days: int = 7,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Mark batches running for more than ``max_days`` days as failed and return the updated ledger."""
    ledger = (
        Warehouse(spark, warehouse_dir)
        .adopt(ParquetFolder(spark, data_dir), "batch_events")
        .ledger
    )
    cutoff = datetime.combine(day - timedelta(max_days), time(tzinfo=UTC))
    closed_df = ledger.finish_all(
        find_unfinished_batches(ledger.states(), cutoff), FAILED, INTERRUPTED_MESSAGE
    )
    states_df = ledger.states().join(
        closed_df.selectExpr("batch_id", "true as closed"), "batch_id", "left"
    )
    return states_df.selectExpr(
        "batch_id",
        "batch_type",
        "started_at",
        "status",
        "message",
        "closed is true as closed_now",
    )


def _init_factory_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *records: str
) -> Warehouse:
    return Warehouse(spark, warehouse_dir).adopt(
        ParquetFolder(spark, data_dir), *_FACTORY_TABLES, *records
    )
