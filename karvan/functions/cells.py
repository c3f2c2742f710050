"""Parse spreadsheet cells into typed values.

A cell is a struct of ``kind`` (text, number, date or boolean), ``text_value`` and ``number_value``; an empty
cell is null. Values that can't be converted to the target type become null instead of raising an error.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from karvan.functions.text import to_ascii_digits, trim_whitespace

_EXCEL_EPOCH = date(1899, 12, 30)
# Valid date range. Prevents Jalali dates entered as text from being parsed as Gregorian dates.
_FIRST_DATE = date(1678, 1, 1)
_LAST_DATE = date(2261, 12, 31)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"
_TIME_PATTERN = (
    r"(?:T|\s+)\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?\s*(?i:[AP]M|Z|[+-]\d\d:?\d\d)?"
)
_DATE_PATTERN = rf"\A(\d{{4}}[-/]\d{{1,2}}[-/]\d{{1,2}})(?:{_TIME_PATTERN})?\z"


def has_content(cell: Column) -> Column:
    """Return whether a cell is neither null nor blank."""
    return cell.isNotNull() & (
        (cell["kind"] != "text") | (trim_whitespace(cell["text_value"]) != "")
    )


def cell_text(cell: Column) -> Column:
    """Format a cell as a string.

    Text is unchanged, whole numbers have no decimal places, booleans become True or False, dates have second
    precision, and null cells become empty strings.
    """
    number = cell["number_value"]
    integer_str = number.try_cast("decimal(38,0)").cast("string")
    decimal_str = F.regexp_replace(
        number.try_cast("decimal(38,21)").cast("string"), "0+$", ""
    )
    number_str = F.when(number == F.rint(number), integer_str).when(
        F.abs(number) >= 1e-4, decimal_str
    )
    seconds = F.rint(number * 86_400).cast("bigint")
    date_str = F.timestamp_add(
        "SECOND", seconds, F.lit(_EXCEL_EPOCH).cast("timestamp_ntz")
    ).cast("string")
    is_date = (cell["kind"] == "date") & number.between(
        _to_excel_serial(date.min), _to_excel_serial(date.max)
    )
    formatted = F.when(is_date, date_str).when(
        cell["kind"] == "boolean", F.when(number != 0, "True").otherwise("False")
    )
    return F.coalesce(
        cell["text_value"], formatted, number_str, number.cast("string"), F.lit("")
    )


def cell_integer(cell: Column, *, decimal_text: bool = True) -> Column:
    """Convert a number or numeric string to an integer, truncating toward zero. Booleans become 1 or 0.

    If ``decimal_text`` is False, strings containing a decimal point become null.
    """
    text = to_ascii_digits(trim_whitespace(cell["text_value"]))
    number_str = F.regexp_extract(
        text, _DECIMAL_PATTERN if decimal_text else _INTEGER_PATTERN, 0
    )
    integer_part = F.substring_index(
        F.regexp_replace(number_str, r"\A[+-]?\.", "0."), ".", 1
    )
    from_number = cell["number_value"].try_cast("bigint")
    return F.when(cell["kind"].isin("number", "boolean"), from_number).otherwise(
        integer_part.try_cast("bigint")
    )


def cell_date(cell: Column) -> Column:
    """Parse an Excel serial number or a year-month-day string as a date, ignoring any time component."""
    serial = cell["number_value"].try_cast("int")
    is_in_range = serial.between(
        _to_excel_serial(_FIRST_DATE), _to_excel_serial(_LAST_DATE)
    )
    from_serial = F.when(is_in_range, F.date_add(F.lit(_EXCEL_EPOCH), serial))

    date_str = F.regexp_extract(
        to_ascii_digits(trim_whitespace(cell["text_value"])), _DATE_PATTERN, 1
    )
    parsed_date = F.translate(date_str, "/", "-").try_cast("date")
    from_text = F.when(parsed_date.between(_FIRST_DATE, _LAST_DATE), parsed_date)
    return F.when(cell["kind"] == "text", from_text).otherwise(from_serial)


def _to_excel_serial(day: date) -> int:
    return (day - _EXCEL_EPOCH).days
