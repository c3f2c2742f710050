"""Feed loads, run end to end or one step at a time. ``warehouse_dir`` is the target warehouse."""

import logging
from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import BatchRefused, LedgerError
from karvan.jobs import feeds
from karvan.jobs.loads import Load, refresh_feeds
from karvan.jobs.publishing import publish_snapshot, purge_batch
from karvan.operators import extracts
from karvan.operators.changes import summarize_slice_changes
from karvan.operators.extracts import LoadMode, LoadWindow
from karvan.operators.ledger import SUCCESS
from karvan.operators.profiles import profile_windows
from karvan.queries import SNAPSHOT_DATE
from karvan.runtime import run_concurrently, create_report_df
from karvan.schemas import DELIVERY_COLUMNS, TABLE_SCHEMAS
from karvan.sources.inputs import ParquetFolder, read_source
from karvan.sources.splits import build_split_predicates, count_rows_per_split
from karvan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STAGING_COLUMNS = ("batch_id", "ingested_at", "source_table")


def refresh_factory_inventory(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load factory stock dated after the staging high-water mark and return the published stock per product."""
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir).adopt(inputs, "stg_factory_inventory")
    return _run_and_read_published(
        Load(feeds.FACTORY_INVENTORY, inputs, warehouse, day, LoadMode.INCREMENTAL)
    )


def refresh_factory_inventory_direct(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
    triggered_by: str = "direct job",
) -> DataFrame:
    """Load factory stock without the landing step, keeping rows with a zero or null quantity."""
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return _run_and_read_published(
        Load(
            feeds.RAW_FACTORY_INVENTORY,
            inputs,
            warehouse,
            day,
            triggered_by=triggered_by,
        )
    )


def refresh_distributor_inventory(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load one day of distributor stock and return the published stock per product and distributor."""
    return _run_and_read_published(
        _create_load(
            feeds.DISTRIBUTOR_INVENTORY,
            spark,
            data_dir,
            day,
            warehouse_dir,
            LoadMode.SINGLE_DATE,
        )
    )


def refresh_sales_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reload the rolling sales window and return the published month-to-date sales and moving averages."""
    return _run_and_read_published(
        _create_load(feeds.SALES, spark, data_dir, day, warehouse_dir)
    )


def refresh_target_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reload the Jalali year's targets and return the published targets for the current month."""
    return _run_and_read_published(
        _create_load(feeds.TARGETS, spark, data_dir, day, warehouse_dir)
    )


def refresh_delivery_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load factory workbooks and return the published mean delivery and eligibility per product and distributor."""
    return _run_and_read_published(
        _create_load(feeds.DELIVERIES, spark, data_dir, day, warehouse_dir)
    )


def refresh_all_feeds(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the daily load of all five feeds, one batch per feed, and return their outcomes.

    In a persistent warehouse, stock is loaded only for ``day`` once staging has caught up to it.
    """
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir).adopt(inputs, "stg_factory_inventory")
    outcomes = [
        vars(outcome)
        | asdict(outcome.changes)
        | {"total_count": outcome.changes.total_count}
        for outcome in refresh_feeds(
            inputs, warehouse, day, mode=LoadMode.DAILY if warehouse_dir else None
        )
    ]
    schema = """batch_type string, batch_id bigint, status string, staged_rows bigint,
        inserted_count bigint, updated_count bigint, total_count bigint"""
    return create_report_df(spark, outcomes, schema)


def publish_staged_deliveries(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the delivery snapshot from all staged rows, regardless of batch, and return it."""
    inputs = ParquetFolder(spark, data_dir)
    feed = feeds.DELIVERIES
    warehouse = Warehouse(spark, warehouse_dir).adopt(inputs, feed.staging_table)
    snapshot_table = warehouse.table(feed.snapshot_table)
    batch_id = warehouse.ledger.start(
        feed.batch_type, triggered_by="publish from staging"
    )
    with warehouse.ledger.recording_failure(batch_id):
        snapshot_df = feed.snapshot(
            warehouse.table(feed.staging_table).read(), inputs, day
        )
        publish_snapshot(snapshot_table, snapshot_df, feed.snapshot_keys, batch_id, day)
    warehouse.ledger.finish(batch_id, SUCCESS, "OK")
    return snapshot_table.read().drop("batch_id", "created_at")


def publish_staged_batch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the latest staged factory stock batch for its latest date, unless the batch is inconsistent."""
    inputs = ParquetFolder(spark, data_dir)
    feed = feeds.FACTORY_INVENTORY
    warehouse = Warehouse(spark, warehouse_dir).adopt(
        inputs,
        feed.staging_table,
        feed.snapshot_table,
        "batch_events",
        "extract_manifests",
    )
    staged_df = (
        warehouse.table(feed.staging_table).read().select("batch_id", "as_of_datetime")
    )
    latest_row = staged_df.orderBy(F.desc("batch_id"), F.desc("as_of_datetime")).first()
    try:
        if latest_row is None or latest_row.as_of_datetime is None:
            raise BatchRefused("There is no dated batch to publish")
        load = Load(
            feed,
            inputs,
            warehouse,
            latest_row.as_of_datetime,
            batch_id=latest_row.batch_id,
        )
        load.publish()
        return load.published()
    except LedgerError as exc:
        log.warning("%s", exc)
        for table_name in (feed.staging_table, feed.snapshot_table):
            purge_batch(warehouse.table(table_name), latest_row.batch_id)
    except BatchRefused as exc:
        log.warning("%s", exc)
    return create_report_df(spark, [], f"{feed.snapshot_schema}, batch_id bigint")


def land_extracts(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Land each table feed's extract with an initial, a repeat and a forced request; return the manifest after each."""
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def land_feed(feed: feeds.Feed) -> list[dict]:
        load = Load(feed, inputs, warehouse, day, LoadMode.FULL)
        return [
            {"request": request, "reused": load.land(force=request == "forced")}
            | warehouse.landing.manifest(feed.batch_type, load.batch_id)
            for request in ("first", "again", "forced")
        ]

    results = run_concurrently(
        spark, [partial(land_feed, feed) for feed in feeds.FEEDS if feed.lands]
    )
    schema = """batch_type string, request string, reused boolean, status string, last_verified_step string,
        row_count bigint, source_row_count bigint, extract_query_hash string"""
    return create_report_df(
        spark, [row for feed_rows in results for row in feed_rows], schema
    )


def stage_inventory_incremental(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append factory stock dated after the staging high-water mark as a new batch and return that batch."""
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir).adopt(inputs, "stg_factory_inventory")
    load = Load(feeds.FACTORY_INVENTORY, inputs, warehouse, day, LoadMode.INCREMENTAL)
    window_columns = {
        "load_type": F.lit(load.window.mode.name),
        "since_date": F.lit(load.window.since).cast("date"),
    }
    return _read_staged(load).withColumns(window_columns)


def restage_changed_stock(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Restage each (date, factory) slice that differs from the source, to capture late-arriving and corrected stock.

    Returns every slice in the source or staging with its ``action`` and staged row count and quantity before and after.
    """
    inputs = ParquetFolder(spark, data_dir)
    feed = feeds.FACTORY_INVENTORY
    warehouse = Warehouse(spark, warehouse_dir).adopt(inputs, feed.staging_table)
    load = Load(feed, inputs, warehouse, day, LoadMode.CHANGES)
    load.stage()
    load.close()
    return summarize_slice_changes(
        load.slices, load.staging.read(), feed.slice_keys, feed.quantity
    )


def stage_distributor_inventory_raw(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Stage all distributor stock unfiltered, flagging the rows that the regular extract would keep."""
    return _read_staged(
        _create_load(
            feeds.RAW_DISTRIBUTOR_INVENTORY,
            spark,
            data_dir,
            day,
            warehouse_dir,
            LoadMode.FULL,
        )
    )


def stage_daily_sales(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite sales staging with daily totals for the rolling window and return the staged rows."""
    return _read_staged(_create_load(feeds.SALES, spark, data_dir, day, warehouse_dir))


def stage_yearly_targets(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite target staging with the Jalali year's totals per product and month and return the staged rows."""
    return _read_staged(
        _create_load(feeds.TARGETS, spark, data_dir, day, warehouse_dir)
    )


def stage_delivery_workbooks(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite delivery staging with typed rows from all workbooks; return them, or no rows if the batch is rejected."""
    try:
        staged_df = _read_staged(
            _create_load(feeds.DELIVERIES, spark, data_dir, day, warehouse_dir)
        )
    except BatchRefused as exc:
        log.error("%s", exc)
        staged_df = create_report_df(spark, [], TABLE_SCHEMAS["stg_deliveries"])
    return staged_df.select("source_file", *DELIVERY_COLUMNS)


def load_window_preview(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Preview the row count and date range of a full, an incremental and a single-date factory stock load."""
    inputs = ParquetFolder(spark, data_dir)
    windows = {
        "full": LoadWindow(),
        "incremental": LoadWindow.after(
            extracts.get_high_water_mark(inputs["stg_factory_inventory"])
        ),
        "single_date": LoadWindow.on(day),
    }
    profiles_df = profile_windows(
        extracts.factory_stock(inputs["inventory_fact"]), "as_of_datetime", windows
    )
    return profiles_df.withColumnRenamed("window", "load_mode").drop("distinct_dates")


def read_source_query(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    look_back_days: int = 7,
) -> DataFrame:
    """Read source stock rows in the lookback window using a parameterized query and an explicit schema."""
    return read_source(
        ParquetFolder(spark, data_dir),
        "inventory_fact",
        schema="""factory_id bigint, product_id bigint, product_batch_no string,
            as_of_datetime date, on_hand_qty bigint""",
        query="SELECT *, fact_date AS as_of_datetime, qty AS on_hand_qty FROM {source} WHERE fact_date >= :since",
        parameters={"since": day - timedelta(look_back_days)},
    )


def plan_source_splits(
    spark: SparkSession, data_dir: str, table: str = "sales_fact", splits: int = 32
) -> DataFrame:
    """Return predicates that evenly partition a database read of a fact table, with row counts from ``data_dir``."""
    df = ParquetFolder(spark, data_dir)[table]
    return count_rows_per_split(
        df,
        build_split_predicates(
            df, ["product_id", "fact_date", "distributor_id"], splits
        ),
    )


def _create_load(
    feed: feeds.Feed,
    spark: SparkSession,
    data_dir: str,
    day: date,
    warehouse_dir: str | None,
    mode: LoadMode | None = None,
) -> Load:
    return Load(
        feed, ParquetFolder(spark, data_dir), Warehouse(spark, warehouse_dir), day, mode
    )


def _read_staged(load: Load) -> DataFrame:
    load.stage_from_source()
    return load.staged().drop(*_STAGING_COLUMNS)


def _run_and_read_published(load: Load) -> DataFrame:
    """Run a load and return its published rows, or an empty DataFrame if the batch was rejected."""
    try:
        load.run()
    except BatchRefused as exc:
        log.warning("%s", exc)
    return load.published().drop("batch_id")
