"""Tests for column functions: calendar arithmetic, name normalization, rounding and cell conversion."""

import unicodedata
from datetime import date, timedelta
from decimal import Decimal

import pytest

from karvan.errors import CalendarError
from karvan.functions import cells, jalali, numbers, text
from karvan.operators.calendar import (
    JalaliMonth,
    build_calendar,
    get_month_for_date,
    get_months_by_number,
)
from tests.comparing import assert_rows, to_sorted_rows

CELL_SCHEMA = "struct<kind string, text_value string, number_value double>"
JOINER = "\N{ZERO WIDTH NON-JOINER}"
MARK = "\N{RIGHT-TO-LEFT MARK}"
NO_BREAK = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(frame):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, data_type, cases):
        df = frame(f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(
                zip(cases, (row[0] for row in df.select(column_fn(df.value)).collect()))
            )
            == cases
        )

    return assert_cases


def to_typed_cell(value):
    return ("text", value, None)


def number(value, kind="number"):
    return (kind, None, float(value))


def test_jalali_date_parts_match_reference_over_a_century(spark):
    def days_in_month(year, month):
        is_leap = year % 33 in (1, 5, 9, 13, 17, 22, 26, 30)
        return 31 if month <= 6 else 30 if month < 12 or is_leap else 29

    months = [(year, month) for year in range(1350, 1450) for month in range(1, 13)]
    days = [
        (*month, day + 1) for month in months for day in range(days_in_month(*month))
    ]
    start_date = date(2024, 3, 20) - timedelta(days.index((1403, 1, 1)))
    expected = [
        (start_date + timedelta(offset), y, m, d, y * 100 + m)
        for offset, (y, m, d) in enumerate(days)
    ]
    assert_rows(build_calendar(spark, start_date, expected[-1][0]), expected)


def test_build_calendar_matches_calendar_table(spark, calendar):
    expected = to_sorted_rows(calendar)
    assert_rows(build_calendar(spark, expected[0][0], expected[-1][0]), expected)


def test_month_start_converts_yyyymm_to_date(check):
    check(
        jalali.month_start,
        "int",
        {140301: date(2024, 3, 20), 140312: date(2025, 2, 19), None: None},
    )


def test_validates_and_shifts_yyyymm(check):
    check(
        jalali.valid_yyyymm,
        "int",
        {14040215: 140402, 140413: None, 140400: None, 3: None, -140402: None},
    )
    check(
        lambda month: jalali.shift_yyyymm(month, -5),
        "int",
        {140402: 140309, 140406: 140401, 140405: 140312},
    )
    check(
        lambda month: jalali.shift_yyyymm(month, 17),
        "int",
        {140407: 140512, 140408: 140601},
    )


def test_calendar_lookups_raise_on_missing_date_or_month(calendar):
    assert get_month_for_date(calendar, date(2025, 3, 20)) == JalaliMonth(
        1403, 12, date(2025, 2, 19)
    )
    with pytest.raises(CalendarError):
        get_month_for_date(calendar, date(1999, 1, 1))
    with pytest.raises(CalendarError, match="150001"):
        get_months_by_number(calendar, [140403, 150001])


@pytest.mark.parametrize("form", text.NORMALIZATION_FORMS)
def test_normalize_unicode_matches_unicodedata(check, form):
    names = [
        "",
        "آسپرین",
        unicodedata.normalize("NFD", "آب é"),
        "ﻛﺎﻻ ﬁ ½",
        f"a{NO_BREAK}b",
        "한글",
        "𝟘",
    ]
    expected = {name: unicodedata.normalize(form, name) for name in names}
    check(
        lambda name: text.normalize_unicode(name, form),
        "string",
        expected | {None: None},
    )


def test_name_keys(check):
    check(
        text.exact_name, "string", {"a  ": "a", " a\t": " a\t", "  ": None, None: None}
    )
    check(
        text.clean_name, "string", {f"{NO_BREAK}a{JOINER}b\t": "ab", f"{MARK} a": " a"}
    )
    check(
        text.match_key,
        "string",
        {f" Vita{NO_BREAK}MIN {JOINER}C": "vitaminc", "ي": "ي", "۱": "۱"},
    )


def test_decimal_mean_rounds_half_away_from_zero(check):
    cases = {
        (1, 32): Decimal("0.0313"),
        (-1, 32): Decimal("-0.0313"),
        (100, 3): Decimal("33.3333"),
        (0, 0): None,
    }
    check(
        lambda pair: numbers.decimal_mean(pair.total, pair.n),
        "struct<total bigint, n bigint>",
        cases,
    )


def test_round_to_two_decimals_ignores_floating_point_error(check):
    cases = {
        2.675: Decimal("2.68"),
        -2.675: Decimal("-2.68"),
        1.005 - 1e-13: Decimal("1.01"),
        1.00499: Decimal(1),
    }
    check(lambda _: numbers.round_to_two_decimals("value"), "double", cases)


def test_cell_text(check):
    cases = {
        to_typed_cell(" a "): " a ",
        number(40000000): "40000000",
        number(-0.0): "0",
        number(1.5): "1.5",
        None: "",
    }
    check(
        cells.cell_text,
        CELL_SCHEMA,
        cases | {number(12345678.25): "12345678.25", number(0.0005): "0.0005"},
    )


def test_cell_text_formats_booleans_and_dates(check):
    cases = {
        number(1, "boolean"): "True",
        number(0, "boolean"): "False",
        number(1e9, "date"): "1000000000",
    }
    date_cases = {
        45813.75: "2025-06-05 18:00:00",
        45813.9999999: "2025-06-06 00:00:00",
        0: "1899-12-30 00:00:00",
    }
    check(
        cells.cell_text,
        CELL_SCHEMA,
        cases
        | {number(serial, "date"): expected for serial, expected in date_cases.items()},
    )


def test_cell_integer(check):
    valid = {
        "123.5": 123,
        "-1.9": -1,
        " +7 ": 7,
        "۱۲۳": 123,
        "٤٢": 42,
        "-.5": 0,
        "5.": 5,
        "007": 7,
    }
    valid |= {"9223372036854775807.9": 2**63 - 1}
    invalid = [
        "abc",
        "1,200",
        "12 عدد",
        "-",
        "#N/A",
        "1 2",
        "1e3",
        "NaN",
        "9223372036854775808",
    ]
    cases = {
        to_typed_cell(value): expected
        for value, expected in (valid | dict.fromkeys(invalid)).items()
    }
    cases |= {
        number(-2.9): -2,
        number(1e19): None,
        number(1, "boolean"): 1,
        number(9, "date"): None,
        None: None,
    }
    check(cells.cell_integer, CELL_SCHEMA, cases)


def test_month_cells_reject_decimal_text(check):
    cases = {
        to_typed_cell("140403"): 140403,
        to_typed_cell("140403.0"): None,
        number(140403.7): 140403,
    }
    check(lambda cell: cells.cell_integer(cell, decimal_text=False), CELL_SCHEMA, cases)


def test_cell_date(check):
    expected = date(2024, 1, 30)
    valid = [
        "2024-01-30",
        " 2024/1/30 ",
        "2024-01-30 08:15:00",
        "2024-01-30T08:15",
        "۲۰۲۴/۰۱/۳۰",
    ]
    invalid = [
        "1402/11/10",
        "2023-02-29",
        "2024-13-01",
        "30/01/2024",
        "2024-01",
        "2262-01-01",
        "2024-01-30 soon",
    ]
    cases = {to_typed_cell(value): expected for value in valid} | {
        to_typed_cell(value): None for value in invalid
    }
    cases |= {
        number(45321): expected,
        number(45321.9, "date"): expected,
        number(14030101): None,
        number(1e300): None,
    }
    check(
        cells.cell_date,
        CELL_SCHEMA,
        cases | {number(1, "boolean"): date(1899, 12, 31), None: None},
    )
