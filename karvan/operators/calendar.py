"""Look up Jalali months in the calendar table, or compute them arithmetically."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from karvan.errors import CalendarError
from karvan.functions import jalali


@dataclass(frozen=True)
class JalaliMonth:
    """A Jalali month, with the Gregorian date of its first day."""

    year: int
    month: int
    start: date

    @property
    def yyyymm(self) -> int:
        return self.year * 100 + self.month

    def shifted(self, months: int) -> int:
        """Return the ``yyyymm`` of the month that is ``months`` later, or earlier if negative."""
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return year * 100 + month + 1


def with_jalali_parts(df: DataFrame, date_column: str) -> DataFrame:
    """Add a date's Jalali year, month, day, ``yyyymm`` and ``month_start``, without using a calendar table."""
    day = F.col(date_column)
    year = F.col("jalali_year")
    month = F.col("jalali_month")
    return (
        df.withColumn("jalali_year", jalali.jalali_year(day))
        .withColumn("jalali_month", jalali.jalali_month(day, year))
        .withColumn("jalali_yyyymm", year * 100 + month)
        .withColumn("month_start", jalali.month_start(F.col("jalali_yyyymm")))
        .withColumn("jalali_day", F.date_diff(day, "month_start") + 1)
        .select(
            *df.columns,
            "jalali_year",
            "jalali_month",
            "jalali_day",
            "jalali_yyyymm",
            "month_start",
        )
    )


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate a calendar table arithmetically for an inclusive date range, for deployments that don't have one."""
    offsets = spark.range((end_date - start_date).days + 1)
    days = offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("calendar_date")
    )
    return with_jalali_parts(days, "calendar_date").drop("month_start")


def get_month_for_date(calendar: DataFrame, day: date) -> JalaliMonth:
    """Return the Jalali month that contains ``day``."""
    row = calendar.filter(F.col("calendar_date") == day).first()
    if row is None:
        raise CalendarError(f"The calendar lacks {day}")
    return JalaliMonth(
        row.jalali_year, row.jalali_month, day - timedelta(row.jalali_day - 1)
    )


def get_months_by_number(
    calendar: DataFrame, month_numbers: Sequence[int]
) -> list[JalaliMonth]:
    """Return the Jalali months with the given ``yyyymm`` numbers."""
    first_days = calendar.filter(
        F.col("jalali_yyyymm").isin(*month_numbers) & (F.col("jalali_day") == 1)
    )
    start_dates = dict(first_days.select("jalali_yyyymm", "calendar_date").collect())
    if missing := [yyyymm for yyyymm in month_numbers if yyyymm not in start_dates]:
        raise CalendarError(f"The calendar lacks the months {missing}")
    return [
        JalaliMonth(*divmod(yyyymm, 100), start_dates[yyyymm])
        for yyyymm in month_numbers
    ]


def with_month_start(calendar: DataFrame) -> DataFrame:
    """Add ``month_start`` to the calendar. Months whose first day is missing are dropped."""
    first_day = F.min(F.when(F.col("jalali_day") == 1, F.col("calendar_date")))
    with_start = calendar.withColumn(
        "month_start", first_day.over(Window.partitionBy("jalali_yyyymm"))
    )
    return with_start.dropna(subset="month_start")


def with_months_back(calendar: DataFrame, month: JalaliMonth) -> DataFrame:
    """Return each calendar date with ``months_back``: 0 in ``month``, 1 in the previous month, and so on."""
    months_back = (month.year - F.col("jalali_year")) * 12 + (
        month.month - F.col("jalali_month")
    )
    return calendar.select("calendar_date", months_back.alias("months_back"))


def join_calendar(df: DataFrame, date_column: str, calendar: DataFrame) -> DataFrame:
    """Inner join ``df`` to the calendar, dropping rows with a null or unmatched date.

    The calendar is broadcast because it has only one row per day (36,525 per century), whatever the fact table's size.
    """
    join_condition = F.col(date_column) == F.col("calendar_date")
    return df.join(F.broadcast(calendar), join_condition).drop("calendar_date")
