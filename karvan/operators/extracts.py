"""Source extract queries for each feed. All filters are pushed down to the scan."""

from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.functions.jalali import jalali_year
from karvan.schemas import PAIR_KEYS

# Statuses that count as distributor stock: on hand (spelt with the Arabic yeh) and in transit.
STOCK_STATUSES = ("موجودي", "در راه")
SALES_WINDOW_MONTHS = 6

_STOCK_COLUMNS = [
    "product_id",
    "product_batch_no",
    "fact_date as as_of_datetime",
    "qty as on_hand_qty",
]


class LoadMode(StrEnum):
    """Date selection strategy for a stock load. ``DAILY`` is incremental unless staging already reaches its date.

    ``CHANGES`` compares all dates and loads the days on which a factory's or distributor's data differs from staging.
    """

    FULL = "full"
    INCREMENTAL = "incremental"
    SINGLE_DATE = "single_date"
    DAILY = "daily"
    CHANGES = "changes"


@dataclass(frozen=True)
class LoadWindow:
    """Date range of a stock load: all dates, dates from ``since`` onward, or only ``since``."""

    mode: LoadMode = LoadMode.FULL
    since: date | None = None

    @classmethod
    def after(cls, high_water_mark: date | None) -> "LoadWindow":
        """Return the incremental window after the high-water mark, or a full window if nothing has been staged."""
        if high_water_mark == date.max:
            raise ConfigurationError(
                f"No day follows {date.max}; purge the batch that staged it, or load in full"
            )
        return (
            cls(LoadMode.INCREMENTAL, high_water_mark + timedelta(1))
            if high_water_mark
            else cls()
        )

    @classmethod
    def on(cls, day: date) -> "LoadWindow":
        return cls(LoadMode.SINGLE_DATE, day)

    def covers(self, date_column: str) -> Column:
        if self.since is None:
            return F.lit(True)
        day = F.col(date_column)
        return (
            day == self.since
            if self.mode == LoadMode.SINGLE_DATE
            else day >= self.since
        )


ALL_DATES = LoadWindow()


def get_high_water_mark(staged: DataFrame) -> date | None:
    """Return the latest date in a staging table."""
    return staged.agg(F.max("as_of_datetime")).first()[0]


def factory_stock(
    inventory: DataFrame, window: LoadWindow = ALL_DATES, *, raw: bool = False
) -> DataFrame:
    """Extract stock rows with factory and product ids. Zero and null quantities are dropped unless ``raw``."""
    df = inventory.filter("factory_id is not null and product_id is not null")
    df = df if raw else df.filter("qty != 0")
    return df.filter(window.covers("fact_date")).selectExpr(
        "factory_id", *_STOCK_COLUMNS
    )


def distributor_stock(
    inventory: DataFrame,
    window: LoadWindow = ALL_DATES,
    *,
    raw: bool = False,
    statuses: tuple[str, ...] = STOCK_STATUSES,
) -> DataFrame:
    """Extract non-zero stock rows in one of ``statuses`` that have distributor, center and product ids.

    With ``raw``, the quantity and status filters are skipped, and ``in_regular_extract`` flags rows that pass them.
    """
    is_regular = (F.col("qty") != 0) & F.rtrim("status").isin(*statuses)
    df = inventory.filter(
        "distributor_id is not null and center_id is not null and product_id is not null"
    )
    df = df.filter(window.covers("fact_date"))
    columns = ["distributor_id", "center_id", *_STOCK_COLUMNS]
    if raw:
        flagged = df.withColumn("in_regular_extract", is_regular.eqNullSafe(True))
        return flagged.selectExpr(*columns, "in_regular_extract")
    return df.filter(is_regular).selectExpr(*columns)


def extract_valid_sales(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract invoice lines with all three ids and a non-zero quantity, using the staging column names."""
    is_valid = "distributor_id is not null and center_id is not null and product_id is not null and qty != 0"
    return sales.filter(is_valid).selectExpr(
        *PAIR_KEYS, "fact_date as as_of_datetime", "qty as sales_qty", *extra_cols
    )


def sales_window_start(snapshot_date: date) -> date:
    """Return the first day of the Gregorian month six months earlier. The oldest Jalali month is thus partial."""
    year, month = divmod(
        snapshot_date.year * 12 + snapshot_date.month - 1 - SALES_WINDOW_MONTHS, 12
    )
    return date(year, month + 1, 1)


def extract_daily_sales(sales: DataFrame, snapshot_date: date) -> DataFrame:
    """Aggregate net sales per pair and day over the full rolling window to capture late-arriving invoice lines."""
    in_window = F.col("as_of_datetime").between(
        sales_window_start(snapshot_date), snapshot_date
    )
    grouped = (
        extract_valid_sales(sales)
        .filter(in_window)
        .groupBy(*PAIR_KEYS, "as_of_datetime")
    )
    return grouped.agg(F.sum("sales_qty").alias("sales_qty"))


def extract_yearly_targets(targets: DataFrame, snapshot_date: date) -> DataFrame:
    """Sum targets, including corrections, per product and month for the snapshot date's Jalali year."""
    return (
        targets.filter(F.col("target_year") == jalali_year(F.lit(snapshot_date)))
        .filter(
            "product_id is not null and target_month is not null and target_quantity is not null"
        )
        .groupBy("product_id", "target_year", "target_month")
        .agg(F.sum("target_quantity").alias("target_quantity"))
        .withColumn("as_of_datetime", F.lit(snapshot_date))
    )
