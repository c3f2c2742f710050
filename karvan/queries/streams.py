"""Streaming loads over historical data. Each query replays a table as a stream into a new warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from karvan.jobs.feeds import DELIVERIES, FACTORY_INVENTORY
from karvan.operators import profiles
from karvan.operators.sales import MEASURES
from karvan.queries import SNAPSHOT_DATE
from karvan.schemas import PAIR_KEYS
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse
from karvan.streaming import current, staging
from karvan.streaming.inbox import replay_as_stream

INCREMENTS = 3


def stream_sales_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Build the sales snapshot from a stream of invoice lines, including late-arriving ones."""
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark)
    sales_lines = replay_as_stream(inputs, "sales_fact", increments)
    current.stream_sales(
        sales_lines, inputs["dim_date"], warehouse, day
    ).awaitTermination()
    return current.get_sales_table(warehouse, day).read().select(*PAIR_KEYS, *MEASURES)


def stream_rolling_sales(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Return the sales snapshot for ``day`` from a stream last started the day before, without reprocessing input."""
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark)
    sales_lines = replay_as_stream(inputs, "sales_fact", increments)
    current.stream_rolling_sales(
        sales_lines, inputs["dim_date"], warehouse, day - timedelta(1)
    ).awaitTermination()
    return current.read_rolling_sales_snapshot(
        warehouse, inputs["dim_date"], day
    ).select(*PAIR_KEYS, *MEASURES)


def stream_distributor_stock(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    increments: int = INCREMENTS,
) -> DataFrame:
    """Return each pair's latest stock as of ``day`` from a stream of stock rows that may arrive out of order."""
    stock = replay_as_stream(
        ParquetFolder(spark, data_dir), "inventory_fact", increments
    )
    warehouse = Warehouse(spark)
    current.stream_distributor_stock(stock, warehouse, through=day).awaitTermination()
    return current.get_distributor_stock_table(warehouse).read()


def stream_batch_ledger(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Return the state of every load from a stream that may contain late, duplicate and out-of-order events."""
    events = replay_as_stream(
        ParquetFolder(spark, data_dir), "batch_events", increments
    )
    warehouse = Warehouse(spark)
    current.stream_ledger(events, warehouse).awaitTermination()
    return current.get_ledger_table(warehouse).read()


def stream_factory_staging(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Stream factory stock into staging and summarize the staging table by day and factory."""
    stock = replay_as_stream(
        ParquetFolder(spark, data_dir), "inventory_fact", increments
    )
    warehouse = Warehouse(spark)
    staging.stream_factory_staging(stock, warehouse).awaitTermination()
    return profiles.stock_by_day_and_factory(
        warehouse.table(FACTORY_INVENTORY.staging_table).read()
    )


def stream_delivery_archives(
    spark: SparkSession, data_dir: str, increments: int = INCREMENTS
) -> DataFrame:
    """Stream workbooks from delivery archives into staging and summarize the staging table by archive and file."""
    archives = replay_as_stream(
        ParquetFolder(spark, data_dir), "delivery_archives", increments
    )
    warehouse = Warehouse(spark)
    staging.stream_delivery_staging(archives, warehouse).awaitTermination()
    return profiles.deliveries_by_file(warehouse.table(DELIVERIES.staging_table).read())
