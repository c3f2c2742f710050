"""Aggregate sales by Jalali month and build snapshots of month-to-date sales and moving averages.

``sales`` is any DataFrame with product_id, distributor_id, as_of_datetime and sales_qty: either invoice lines or
staged daily totals. Moving averages skip months with no rows instead of treating them as zero.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from karvan.functions.numbers import decimal_mean
from karvan.operators.calendar import (
    JalaliMonth,
    join_calendar,
    with_month_start,
    with_months_back,
)
from karvan.operators.extracts import sales_window_start, extract_valid_sales
from karvan.schemas import PAIR_KEYS

MOVING_AVERAGE_MONTHS = (3, 6)
MEASURES = ["sales_mtd", "sales_ma_3", "sales_ma_6"]

_MIN_MONTH_DAYS = 29


def monthly_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return net sales per product-distributor pair and Jalali month."""
    dated_sales = join_calendar(sales, "as_of_datetime", with_month_start(calendar))
    return dated_sales.groupBy(*PAIR_KEYS, "jalali_yyyymm", "month_start").agg(
        F.sum("sales_qty").alias("sales_qty")
    )


def with_moving_averages(monthly: DataFrame) -> DataFrame:
    """Add averages over each pair's previous three and six months. Expects one row per pair and month."""
    window = Window.partitionBy(*PAIR_KEYS).orderBy("jalali_yyyymm")
    totals = {
        f"total_{n}": F.sum("sales_qty").over(window.rowsBetween(-n, -1))
        for n in MOVING_AVERAGE_MONTHS
    }
    with_totals = monthly.withColumns(
        {**totals, "earlier_months": F.row_number().over(window) - 1}
    )
    averages = (
        decimal_mean(F.col(f"total_{n}"), F.least("earlier_months", F.lit(n))).alias(
            f"sales_ma_{n}"
        )
        for n in MOVING_AVERAGE_MONTHS
    )
    return with_totals.select(*monthly.columns, *averages)


def sales_snapshot(
    sales: DataFrame,
    calendar: DataFrame,
    snapshot_date: date,
    month: JalaliMonth,
    since: date | None = None,
) -> DataFrame:
    """Compute month-to-date sales and moving averages for pairs with sales from ``since`` to ``snapshot_date``.

    ``month`` must contain ``snapshot_date``. The window spans only a few months, so each is a conditional sum in a
    single aggregation that shuffles one row per pair and task. Also supports streaming DataFrames.
    """
    since = since or sales_window_start(snapshot_date)
    totals = (
        _filter_to_window(sales, calendar, month, since, snapshot_date)
        .groupBy(*PAIR_KEYS)
        .agg(
            _month_to_date(snapshot_date).alias("sales_mtd"),
            _monthly_history_agg(month, since).alias("history"),
        )
    )
    return totals.select(
        F.lit(month.start).alias("snapshot_month"),
        *PAIR_KEYS,
        F.lit(month.year).alias("jalali_year"),
        F.lit(month.month).alias("jalali_month"),
        "sales_mtd",
        *_moving_average_columns("history"),
    )


def sales_snapshot_by_day(
    sales: DataFrame, calendar: DataFrame, snapshot_date: date, month: JalaliMonth
) -> DataFrame:
    """Compute the snapshot as of each day of ``month`` through ``snapshot_date`` in a single aggregation."""
    days = [
        month.start + timedelta(offset)
        for offset in range((snapshot_date - month.start).days + 1)
    ]
    start_dates = sorted({sales_window_start(day) for day in days})

    aggs = [_month_to_date(day).alias(f"mtd_{index}") for index, day in enumerate(days)]
    for index, since in enumerate(start_dates):
        first_sale = F.expr(
            f"min(if(as_of_datetime >= date'{since}', as_of_datetime, null))"
        )
        aggs += [
            first_sale.alias(f"first_{index}"),
            _monthly_history_agg(month, since).alias(f"history_{index}"),
        ]
    totals = (
        _filter_to_window(sales, calendar, month, start_dates[0], snapshot_date)
        .groupBy(*PAIR_KEYS)
        .agg(*aggs)
    )
    totals = totals.withColumns(
        {
            f"means_{index}": F.struct(*_moving_average_columns(f"history_{index}"))
            for index in range(len(start_dates))
        }
    )

    def build_day_struct(day_index: int, day: date) -> Column:
        window_index = start_dates.index(sales_window_start(day))
        return F.expr(
            f"struct(date'{day}' as snapshot_date, mtd_{day_index} as sales_mtd,"
            f" first_{window_index} as first_sale, means_{window_index} as means)"
        )

    daily = totals.select(
        *PAIR_KEYS,
        F.inline(F.array(*(build_day_struct(*entry) for entry in enumerate(days)))),
    )
    return daily.filter("first_sale <= snapshot_date").select(
        "snapshot_date", *PAIR_KEYS, "sales_mtd", "means.*"
    )


def sales_by_period(sales: DataFrame, calendar: DataFrame, through: date) -> DataFrame:
    """Pre-aggregate ``sales`` to a few rows per pair, preserving snapshots for ``through`` and all later dates.

    Windows start on a Gregorian month boundary and are aggregated by Jalali month, so dates up to ``through`` that
    share both months are rolled up to the earliest of them. Later dates keep daily grain, and dates before the window
    are dropped. The result can be re-aggregated with additional sales or a later ``through``.
    """
    day = F.col("as_of_datetime")
    months = calendar.select("calendar_date", "jalali_yyyymm")
    dated_sales = join_calendar(
        sales.filter(day >= sales_window_start(through)), "as_of_datetime", months
    )
    by_period = dated_sales.groupBy(
        *PAIR_KEYS, "jalali_yyyymm", F.trunc(day, "month"), F.when(day > through, day)
    )
    totals = by_period.agg(
        F.min(day).alias("as_of_datetime"), F.sum("sales_qty").alias("sales_qty")
    )
    return totals.select(*PAIR_KEYS, "as_of_datetime", "sales_qty")


def _filter_to_window(
    sales: DataFrame, calendar: DataFrame, month: JalaliMonth, start: date, end: date
) -> DataFrame:
    window_sales = sales.filter(F.col("as_of_datetime").between(start, end))
    return join_calendar(
        window_sales, "as_of_datetime", with_months_back(calendar, month)
    )


def _month_to_date(as_of_date: date) -> Column:
    return F.expr(
        f"sum(if(months_back = 0 and as_of_datetime <= date'{as_of_date}', sales_qty, 0))"
    )


def _monthly_history_agg(month: JalaliMonth, since: date) -> Column:
    """Aggregate prior months into an array of totals, newest first, skipping months with no rows."""
    lookback_months = max((month.start - since).days, 0) // _MIN_MONTH_DAYS + 1
    monthly_totals = (
        f"sum(if(months_back = {offset} and as_of_datetime >= date'{since}', sales_qty, null))"
        for offset in range(1, lookback_months + 1)
    )
    # Equivalent to array_compact, but keeps the aggregation in whole-stage codegen.
    non_null_totals = ", ".join(
        f"nvl2({total}, array({total}), array())" for total in monthly_totals
    )
    return F.expr(f"concat({non_null_totals})")


def _moving_average_columns(history_column: str) -> list[Column]:
    def build_moving_average(months: int) -> Column:
        total_sql = " + ".join(
            f"zeroifnull(get({history_column}, {index}))" for index in range(months)
        )
        return decimal_mean(
            F.expr(total_sql), F.expr(f"least(size({history_column}), {months})")
        )

    return [
        build_moving_average(months).alias(f"sales_ma_{months}")
        for months in MOVING_AVERAGE_MONTHS
    ]


def selling_centers(sales: DataFrame, snapshot_date: date) -> DataFrame:
    """Count the distinct ``centers`` with sales for each pair in the rolling window, using invoice lines."""
    in_window = F.col("as_of_datetime").between(
        sales_window_start(snapshot_date), snapshot_date
    )
    invoice_lines = extract_valid_sales(sales, "center_id").filter(in_window)
    return invoice_lines.groupBy(*PAIR_KEYS).agg(
        F.count_distinct("center_id").alias("centers")
    )
