"""Parse factory delivery workbooks into typed rows: file discovery, table matching and column mapping.

``read_deliveries`` parses the workbooks once into a DataFrame with one row per delivery and at
least one row per file. The staging rows and all reports are derived from that DataFrame.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import DamagedSource, EmptyBatch
from karvan.functions import text
from karvan.functions.cells import cell_date, cell_integer, cell_text, has_content
from karvan.operators.reshape import union_by_name, with_expressions
from karvan.schemas import DELIVERY_COLUMNS, DELIVERY_SHEET_FIELDS
from karvan.sources.sheet_xml import cell_lookup_sql
from karvan.sources.workbooks import (
    FILE,
    extract_first_table_blocks,
    parse_blocks,
    repartition_blocks,
    with_headers,
)

# Delivery workbooks are named "<prefix> - <factory> - <year>.xlsx". The yearly summary duplicates their rows.
FILE_PREFIX = "دیتابیس تحویل به پخش ها"
IGNORED_FILES = (f"{FILE_PREFIX} - 1404.xlsx",)

_HEADERS = [header for header, _, _ in DELIVERY_SHEET_FIELDS]


def extract_factory_name(file_name: Column | str, prefix: str = FILE_PREFIX) -> Column:
    """Extract the factory name from a workbook's file name, or null if it doesn't match the pattern."""
    factory = F.regexp_extract(
        file_name, rf"(?U){re.escape(prefix)}\s*-([^-]+)-\s*\d+\.xlsx?\z", 1
    )
    return F.nullif(text.trim_whitespace(factory), F.lit(""))


def find_delivery_files(
    members: DataFrame,
    prefix: str = FILE_PREFIX,
    ignored: tuple[str, ...] = IGNORED_FILES,
) -> DataFrame:
    """Filter ``members`` to delivery workbooks and add ``factory``. Rows for unreadable archives are retained."""
    name = F.col("file_name")
    is_delivery_file = (
        name.contains(prefix) & name.rlike(r"\.xlsx?\z") & ~name.isin(*ignored)
    )
    return members.filter(is_delivery_file | name.isNull()).withColumn(
        "factory", extract_factory_name(name, prefix)
    )


def names_match(factory: Column, table_name: Column) -> Column:
    """Check whether a table name matches a factory name, trying each normalization independently."""

    def either_contains(left: Column, right: Column) -> Column:
        return left.contains(right) | right.contains(left)

    cleaned = [text.clean_name(name) for name in (factory, table_name)]
    trimmed = [text.trim_whitespace(name) for name in (factory, table_name)]
    conditions = [
        either_contains(*cleaned),
        text.remove_spaces(cleaned[0]) == text.remove_spaces(cleaned[1]),
        F.lower(cleaned[0]) == F.lower(cleaned[1]),
        *(
            either_contains(*(text.normalize_unicode(name, form) for name in trimmed))
            for form in text.NORMALIZATION_FORMS
        ),
    ]
    return reduce(or_, conditions)


def read_factory_tables(files: DataFrame, with_rows: bool = True) -> DataFrame:
    """Read the blocks of the first table in each workbook whose name matches its factory.

    A file with no match yields one row with a null table. Files with no factory are not opened.
    """
    masked_files = with_expressions(
        files, content="if(factory is not null, content, null)"
    )
    return extract_first_table_blocks(
        masked_files, lambda name: names_match(F.col("factory"), name), with_rows
    )


def find_matching_tables(files: DataFrame) -> DataFrame:
    """Return the matching table, if any, for each readable workbook that has a factory."""
    tables = read_factory_tables(
        files.filter("factory is not null"), with_rows=False
    ).filter("readable")
    return tables.selectExpr(
        *FILE, "factory", "sheet_name", "table_name", "size(table_names) as table_count"
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Report missing, extra, repaired and duplicate headers for each matched table."""
    tables = _parse_tables(
        read_factory_tables(files.filter("factory is not null"), with_rows=False)
    )
    findings = """explode(map(
        'missing', array_except(expected, clean),
        'extra', array_except(clean, expected),
        'repaired', array_intersect(expected, filter(clean, (text, place) -> text != headers[place])),
        'repeated', array_distinct(filter(clean, (text, place) -> array_position(clean, text) <= place))
    )) as (finding, found)"""
    return tables.selectExpr(*FILE, findings).selectExpr(
        *FILE, "explode(found) as header", "finding"
    )


def read_deliveries(files: DataFrame) -> DataFrame:
    """Parse workbooks into typed rows. ``is_delivery`` is false for blank rows and file placeholder rows."""
    is_delivery = F.exists("sheet_cells", has_content).eqNullSafe(True)
    return _with_typed_columns(
        _read_sheet_rows(files).withColumn("is_delivery", is_delivery)
    ).drop("sheet_cells")


def deliveries(parsed_df: DataFrame) -> DataFrame:
    """Select the delivery rows to load into staging."""
    return parsed_df.filter("is_delivery").select(
        "archive_id", "source_file", *DELIVERY_COLUMNS
    )


def build_load_report(parsed_df: DataFrame) -> DataFrame:
    """Report ``outcome`` and ``staged_rows`` per file. An unreadable archive has a null ``member_path``."""
    files = parsed_df.groupBy(*FILE, "problem").agg(
        F.count_if("is_delivery").alias("staged_rows")
    )
    outcome = "coalesce(problem, if(staged_rows = 0, 'empty', 'loaded')) as outcome"
    return files.selectExpr(*FILE, outcome, "staged_rows")


def validate_delivery_load(parsed_df: DataFrame) -> None:
    """Raise if no file has deliveries, or if an expected header is missing from every file that does."""
    header_checks = (
        f"bool_or(is_delivery and column_nos[{index}] is not null)"
        for index in range(len(_HEADERS))
    )
    is_corrupt = (
        "problem is not null or forall(column_nos, column_no -> column_no is null)"
    )
    row_count, any_corrupt, *header_flags = parsed_df.selectExpr(
        "count_if(is_delivery)", f"bool_or({is_corrupt})", *header_checks
    ).first()
    if not row_count:
        raise (DamagedSource if any_corrupt else EmptyBatch)(
            "No delivery workbook is usable"
        )
    if missing := [
        header for header, is_present in zip(_HEADERS, header_flags) if not is_present
    ]:
        raise DamagedSource(f"No delivery workbook has the headers {missing}")


def find_rejected_cells(files: DataFrame) -> DataFrame:
    """Return non-empty numeric and date cells that fail conversion and are staged as null."""
    checks = ", ".join(
        f"struct('{column}' as column_name, sheet_cells[{index}] as cell, {column} is null as lost)"
        for index, (_, column, data_type) in enumerate(DELIVERY_SHEET_FIELDS)
        if data_type != "string"
    )
    cells = _with_typed_columns(_read_sheet_rows(files)).selectExpr(
        *FILE, "row_no", f"inline(array({checks}))"
    )
    rejected = cells.filter(F.col("lost") & has_content(F.col("cell")))
    return rejected.select(*FILE, "row_no", "column_name", "cell.*")


def audit_files(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Label each ``file_name`` in either DataFrame as found, missing or unexpected, and count its copies."""
    names = union_by_name(
        actual.selectExpr("file_name", "1 as copy"),
        expected.selectExpr("file_name", "1 as wanted"),
    )
    state = "case when count(copy) = 0 then 'missing' when count(wanted) = 0 then 'unexpected' else 'found' end"
    files = names.filter("file_name is not null").groupBy("file_name")
    return files.agg(F.expr(state).alias("state"), F.count("copy").alias("copies"))


def _parse_tables(blocks: DataFrame) -> DataFrame:
    """Parse table blocks and add the normalized (``clean``) and ``expected`` header arrays."""
    normalized = F.transform(
        "headers",
        lambda header: text.normalize_unicode(text.trim_whitespace(header), "NFC"),
    )
    return with_headers(parse_blocks(blocks)).withColumns(
        {"clean": normalized, "expected": F.lit(_HEADERS)}
    )


def _read_sheet_rows(files: DataFrame) -> DataFrame:
    """Read the rows of each file's table, with ``sheet_cells`` in ``DELIVERY_SHEET_FIELDS`` order."""
    problem = """case
        when member_path is null then 'unreadable_archive'
        when factory is null then 'no_factory'
        when not readable then 'unreadable'
        when table_name is null then 'no_table'
    end as problem"""
    column_nos = "transform(expected, text -> first_column + nullifzero(int(array_position(clean, text))) - 1)"
    blocks = _parse_tables(repartition_blocks(read_factory_tables(files))).selectExpr(
        *FILE,
        "file_name as source_file",
        problem,
        f"{column_nos} as column_nos",
        "rows",
    )
    # Unroll the lookups so they use codegen. Inside a higher-order function they would be interpreted.
    sheet_cells = ", ".join(
        cell_lookup_sql("line", f"column_nos[{index}]")
        for index in range(len(_HEADERS))
    )
    exploded = blocks.selectExpr("* except (rows)", "explode_outer(rows) as line")
    return exploded.selectExpr(
        "* except (line)", "line.row_no", f"array({sheet_cells}) as sheet_cells"
    )


def _with_typed_columns(df: DataFrame) -> DataFrame:
    """Add the staging columns. Columns of the same type are converted together to keep the query plan small."""
    converters = {
        "string": cell_text,
        "date": cell_date,
        "integer": lambda cell: cell_integer(cell, decimal_text=True),
        "month": lambda cell: cell_integer(cell, decimal_text=False),
    }
    cells = {group: [] for group in converters}
    cast_exprs = []
    for index, (_, column, data_type) in enumerate(DELIVERY_SHEET_FIELDS):
        group = (
            "month"
            if column == "delivery_month"
            else "integer" if data_type.endswith("int") else data_type
        )
        cast_exprs.append(
            f"try_cast({group}_values[{len(cells[group])}] as {data_type}) as {column}"
        )
        cells[group].append(f"sheet_cells[{index}]")
    converted_arrays = {
        f"{group}_values": F.transform(
            F.expr(f"array({', '.join(cells[group])})"), convert
        )
        for group, convert in converters.items()
    }
    return df.withColumns(converted_arrays).selectExpr(*df.columns, *cast_exprs)
