"""Queries on staged deliveries: name resolution, monthly snapshots, Jalali dates and size quantiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from karvan.operators import deliveries, names
from karvan.operators.calendar import (
    get_month_for_date,
    get_months_by_number,
    with_jalali_parts,
)
from karvan.operators.profiles import daily_counts
from karvan.queries import SNAPSHOT_DATE
from karvan.sources.inputs import ParquetFolder


def resolve_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received deliveries with their manually entered names resolved to product and distributor IDs."""
    return deliveries.resolve_delivery_keys(
        *_read_staged_and_dimensions(spark, data_dir)
    )


def delivery_snapshot_by_month(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE, months: int = 6
) -> DataFrame:
    """Return a delivery snapshot for each recent month, showing eligibility changes per product-distributor pair."""
    calendar_df = ParquetFolder(spark, data_dir)["dim_date"]
    current_month = get_month_for_date(calendar_df, day)
    snapshot_months = get_months_by_number(
        calendar_df, [current_month.shifted(-offset) for offset in range(months)]
    )
    return deliveries.delivery_snapshot_by_month(
        *_read_staged_and_dimensions(spark, data_dir), snapshot_months
    )


def approx_delivery_quantiles(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate quantiles of recent delivery sizes per product, to assess how well a band around the mean fits."""
    month = get_month_for_date(ParquetFolder(spark, data_dir)["dim_date"], day)
    return deliveries.delivery_size_quantiles(
        *_read_staged_and_dimensions(spark, data_dir), month
    )


def unresolved_delivery_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually entered names that are unmatched or ambiguous, with the affected volume and a suggested ID."""
    return names.find_unresolved_names(*_read_staged_and_dimensions(spark, data_dir))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product, distributor and factory name with its normalized forms and fuzzy match key."""
    staged_df, products_df, distributors_df = _read_staged_and_dimensions(
        spark, data_dir
    )
    return names.with_normal_forms(
        names.distinct_names(
            (staged_df, ["product_name", "distributor_name", "factory_name"]),
            (products_df, ["title", "title_en"]),
            (distributors_df, ["title"]),
        )
    )


def jalali_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert lot expiry dates, which fall beyond the calendar table's range, to Jalali date parts."""
    deliveries_df = ParquetFolder(spark, data_dir)["stg_deliveries"].filter(
        "expiry_date is not null"
    )
    expiry_dates_df = with_jalali_parts(
        daily_counts(deliveries_df, "expiry_date"), "expiry_date"
    )
    return expiry_dates_df.selectExpr("* except (row_count)", "row_count")


def shift_delivery_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manually entered delivery months and return the lookback and eligibility bounds of each."""
    return deliveries.delivery_month_limits(
        ParquetFolder(spark, data_dir)["stg_deliveries"]
    )


def _read_staged_and_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = ParquetFolder(spark, data_dir)
    return inputs["stg_deliveries"], inputs["dim_product"], inputs["dim_distributor"]
