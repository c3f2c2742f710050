"""Arithmetic Jalali (Solar Hijri) calendar functions for dates not covered by a calendar table.

Months 1 to 6 have 31 days, months 7 to 11 have 30, and month 12 has 29, or 30 in a leap year.
Eight of every 33 years are leap years. Months are encoded as ``year * 100 + month``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAYS_BEFORE_UNIX_EPOCH = 492_268
_DAYS_PER_CYCLE = 33 * 365 + 8


def _days_before_year(year: Column) -> Column:
    return (year - 1) * 365 + F.floor((year * 8 + 21) / 33)


def _days_before_month(month: Column) -> Column:
    return (month - 1) * 30 + F.least(month - 1, F.lit(6))


def _to_day_number(date: Column) -> Column:
    return F.unix_date(date).cast("bigint") + _DAYS_BEFORE_UNIX_EPOCH


def jalali_year(date: Column) -> Column:
    """Return the Jalali year of a Gregorian date."""
    return (F.floor((_to_day_number(date) * 33 + 3) / _DAYS_PER_CYCLE) + 1).cast("int")


def jalali_month(date: Column, year: Column) -> Column:
    """Return the Jalali month (1 to 12) of a Gregorian date, given its ``jalali_year``."""
    day_of_year = _to_day_number(date) - _days_before_year(year)
    return (F.floor(F.greatest(day_of_year / 31, (day_of_year - 6) / 30)) + 1).cast(
        "int"
    )


def month_start(yyyymm: Column) -> Column:
    """Return the Gregorian date of the first day of a Jalali month."""
    days = _days_before_year(F.floor(yyyymm / 100)) + _days_before_month(yyyymm % 100)
    return F.date_from_unix_date((days - _DAYS_BEFORE_UNIX_EPOCH).cast("int"))


def valid_yyyymm(value: Column) -> Column:
    """Normalize a YYYYMM or YYYYMMDD value to YYYYMM, returning null if the result is not a valid month."""
    yyyymm = (
        F.when(value >= 1_000_000, F.floor(value / 100)).otherwise(value).cast("int")
    )
    return F.when(
        yyyymm.between(100_000, 999_999) & (yyyymm % 100).between(1, 12), yyyymm
    )


def shift_yyyymm(yyyymm: Column, months: int) -> Column:
    """Add ``months``, which may be negative, to a YYYYMM value, handling year rollover."""
    month_index = F.floor(yyyymm / 100) * 12 + yyyymm % 100 + (months - 1)
    return (F.floor(month_index / 12) * 100 + F.pmod(month_index, F.lit(12)) + 1).cast(
        "int"
    )
