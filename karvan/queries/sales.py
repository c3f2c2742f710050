"""Queries for sales history, demand forecasts and days of supply."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from karvan.functions.numbers import rounded
from karvan.operators import extracts, forecasts, inventory, sales
from karvan.operators.calendar import get_month_for_date
from karvan.queries import SNAPSHOT_DATE
from karvan.runtime import materialize, new_scratch_path
from karvan.schemas import PAIR_KEYS
from karvan.sources.exports import write_json
from karvan.sources.inputs import ParquetFolder

log = logging.getLogger(__name__)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the full sales history by product-distributor pair and Jalali month."""
    return sales.monthly_sales(*_load_sales_and_calendar(spark, data_dir))


def sales_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's three- and six-month moving averages for every month of its history."""
    return sales.with_moving_averages(
        monthly_sales(spark, data_dir).drop("month_start")
    )


def sales_snapshot_backfill(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Rebuild the sales snapshot as of each day of the current Jalali month."""
    sales_lines, calendar = _load_sales_and_calendar(spark, data_dir)
    return sales.sales_snapshot_by_day(
        sales_lines, calendar, day, get_month_for_date(calendar, day)
    )


def demand_trend_forecast(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Forecast each pair's sales for the current month from its linear trend over the previous six months."""
    sales_lines, calendar = _load_sales_and_calendar(spark, data_dir)
    trends = forecasts.trend_forecast(
        sales_lines, calendar, get_month_for_date(calendar, day)
    )
    return trends.select(*PAIR_KEYS, rounded("slope"), rounded("forecast"))


def learned_demand_model(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    months: int = 14,
    output: str | None = None,
) -> DataFrame:
    """Train one demand model across all pairs and evaluate it using the last complete month as a holdout set.

    Writes error metrics for the model and the three-month mean baseline to ``errors_json``.
    """
    sales_lines, calendar = _load_sales_and_calendar(spark, data_dir)
    history = materialize(
        forecasts.sales_history(
            sales_lines, calendar, get_month_for_date(calendar, day), months
        )
    )
    model, predictions = forecasts.hold_out_last_month(history, months)
    log.info("Weights of the latest months, newest first: %s", model.weights)
    write_json(
        forecasts.forecast_errors(predictions),
        f"{output or new_scratch_path(spark, 'model')}/errors_json",
    )
    return predictions


def days_of_supply(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each product's factory and distributor days of supply at the trailing 28-day sales rate."""
    inputs = ParquetFolder(spark, data_dir)
    stock = inputs["inventory_fact"]
    sales_lines = extracts.extract_valid_sales(inputs["sales_fact"])
    supply_days = inventory.days_of_supply(
        extracts.factory_stock(stock),
        extracts.distributor_stock(stock),
        sales_lines,
        day,
    )
    return supply_days.withColumnRenamed("recent_sales", "sales_28d")


def latest_factory_stock(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return each product's factory stock from the latest published snapshot, or the one dated ``day`` if given."""
    return inventory.get_published_stock(
        ParquetFolder(spark, data_dir)["snp_factory_inventory"], day
    )


def _load_sales_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = ParquetFolder(spark, data_dir)
    return extracts.extract_valid_sales(inputs["sales_fact"]), inputs["dim_date"]
