"""Build the snapshot of monthly product targets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.calendar import JalaliMonth


def target_snapshot(
    staged: DataFrame, snapshot_date: date, month: JalaliMonth
) -> DataFrame:
    """Select each product's target for ``month`` from the year's staged targets."""
    in_month = (F.col("target_year") == month.year) & (
        F.col("target_month") == month.month
    )
    return staged.filter(in_month & F.col("product_id").isNotNull()).select(
        F.lit(snapshot_date).alias("snapshot_date"),
        "product_id",
        "target_year",
        "target_month",
        "target_quantity",
    )
