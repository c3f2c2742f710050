"""Read named tables and plain worksheets from many workbooks in parallel.

A single workbook may hold a large share of all rows, so reading has two stages. The first is cheap: it opens each
workbook and splits the selected rows into blocks without parsing their cells. Spark then distributes the blocks
across the cluster for parsing. For a workbook larger than a task's share of the total bytes, or larger than
``WORKBOOK_BYTES_PER_TASK``, ``large_workbooks`` parallelizes the first stage too.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.functions.cells import cell_text
from karvan.runtime import materialize, task_count
from karvan.sources.archives import listed_tables
from karvan.sources.blobs import expand_files
from karvan.sources.large_workbooks import split_into_byte_ranges, cut_ranges
from karvan.sources.sheet_xml import BLOCK_SCHEMA, parse_block_rows, cell_lookup_sql
from karvan.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, CellRange, Workbook

FILE = ["archive_id", "member_path"]
ROWS_PER_BLOCK = 500
# One task splits a workbook up to this size in a fraction of a second, so it is never worth parallelizing.
SMALL_WORKBOOK_BYTES = 1 << 18
# A task's workbooks are sent to Python together, so more input must increase the task count, not the task size.
WORKBOOK_BYTES_PER_TASK = 4 << 20
# Approximate ratio of a workbook's uncompressed XML size to its file size.
_INFLATION = 8

_BLOCK_COLUMNS = f"""
    readable boolean, table_names array<string>, area_no int, block_no int, sheet_name string,
    table_name string, header_row int, first_column int, last_column int, body {BLOCK_SCHEMA}"""


def extract_table_blocks(files_df: DataFrame, with_rows: bool = True) -> DataFrame:
    """Extract the blocks of every named table. ``area_no`` is the table's position in the workbook's ``table_names``.

    Every table produces at least one block, even if empty. A file without tables produces one row with a null table.
    """
    return _split_into_blocks(
        _repartition_files(files_df), lambda workbook: workbook.tables, with_rows
    )


def extract_first_table_blocks(
    files_df: DataFrame, name_filter: Callable[[Column], Column], with_rows: bool = True
) -> DataFrame:
    """Extract the blocks of each workbook's first table matching ``name_filter``. Other tables are skipped.

    A file without a matching table produces one row with a null table.
    """

    @F.arrow_udf("array<string>")
    def list_table_names(contents: pa.Array) -> pa.Array:
        return pa.array(
            [listed_tables(content.as_py()) for content in contents],
            pa.list_(pa.string()),
        )

    def select_first_table(
        workbook: Workbook, matching_names: list[str]
    ) -> list[CellRange]:
        return [
            table for table in workbook.tables if table.table_name in matching_names
        ][:1]

    names = (
        F.col("listed_tables")
        if "listed_tables" in files_df.columns
        else list_table_names("content")
    )
    return _split_into_blocks(
        files_df.withColumn("wanted", F.filter(names, name_filter)),
        select_first_table,
        with_rows,
        "wanted",
    ).drop("wanted")


def extract_sheet_blocks(
    files_df: DataFrame,
    sheet_name: str | None = None,
    header_row: int | None = None,
    skip_rows: int = 0,
) -> DataFrame:
    """Extract the blocks of one sheet per workbook, defaulting to the first sheet.

    ``header_row`` is 1-based and defaults to the first row after ``skip_rows`` rows.
    """
    header_row = skip_rows + 1 if header_row is None else header_row
    if header_row < 1:
        raise ConfigurationError("Sheet rows count from 1")

    def select_sheet(workbook: Workbook) -> list[CellRange]:
        names = [name for name in workbook.sheets if sheet_name in (None, name)]
        return [CellRange(name, None, header_row) for name in names[:1]]

    return _split_into_blocks(
        _repartition_files(files_df), select_sheet, with_rows=True
    )


def repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Hash-partition blocks across all tasks, regardless of their source workbook."""
    return blocks_df.repartition(
        task_count(blocks_df.sparkSession), *FILE, "area_no", "block_no"
    )


def parse_blocks(blocks_df: DataFrame) -> DataFrame:
    """Replace each block's XML with its parsed ``header`` row and data ``rows``."""
    parsed_df = blocks_df.withColumn("body", parse_block_rows("body"))
    return parsed_df.selectExpr(
        "* except (body)",
        "if(get(body, 0).row_no = header_row, get(body, 0), null) as header",
        "filter(body, line -> line.row_no > header_row) as rows",
    )


def with_headers(tables_df: DataFrame) -> DataFrame:
    """Add ``headers`` to parsed table blocks, starting at the first column. Empty headers get a name like 'Column7'."""

    def format_header(cell: Column, column_no: Column) -> Column:
        return F.when(cell.isNull(), F.format_string("Column%d", column_no)).otherwise(
            cell_text(cell)
        )

    column_nos = "sequence(first_column, last_column)"
    header_cells = F.expr(
        f"transform({column_nos}, column_no -> {cell_lookup_sql('header', 'column_no')})"
    )
    return tables_df.withColumn(
        "headers", F.zip_with(header_cells, F.expr(column_nos), format_header)
    )


def read_tables(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell of every named table."""
    cells_df = _cells(
        with_headers(
            parse_blocks(
                repartition_blocks(
                    extract_table_blocks(files_df).filter("body is not null")
                )
            )
        )
    )
    header_sql = "headers[column_no - first_column] as header"
    return cells_df.filter(
        "cell is not null and column_no between first_column and last_column"
    ).selectExpr(*FILE, "table_name", "row_no", "column_no", header_sql, "cell.*")


def read_sheets(blocks_df: DataFrame) -> DataFrame:
    """Parse the output of ``extract_sheet_blocks`` into one row per cell, with at least one row per file."""
    empty_reason_sql = """case
        when not readable then 'unreadable'
        when sheet_name is null then 'missing_sheet'
        when header is null then 'short_sheet'
        else 'empty_sheet'
    end as if_no_cells"""
    header_sql = f"{cell_lookup_sql('header', 'column_no')}.text_value as header"
    cells_df = _cells(parse_blocks(repartition_blocks(blocks_df)))
    return cells_df.selectExpr(
        *FILE,
        empty_reason_sql,
        "sheet_name",
        "row_no",
        "column_no",
        header_sql,
        "cell.*",
    )


def sheet_cells(sheets_df: DataFrame) -> DataFrame:
    """Return the non-empty cells from ``read_sheets``, each with its column header if that header is text."""
    return sheets_df.filter("kind is not null").drop("if_no_cells")


def build_sheet_report(sheets_df: DataFrame) -> DataFrame:
    """Report each file's ``outcome``: 'loaded', or the reason no cells were read."""
    return sheets_df.groupBy(*FILE).agg(
        F.expr("if(count(kind) > 0, 'loaded', min(if_no_cells)) as outcome")
    )


def _cells(parsed_df: DataFrame) -> DataFrame:
    rows_df = parsed_df.selectExpr("* except (rows)", "inline_outer(rows)")
    return rows_df.selectExpr(
        "*", "inline_outer(arrays_zip(column_nos, cells)) as (column_no, cell)"
    )


def _estimate_task_count(spark: SparkSession, total_bytes: int) -> int:
    parallelism = task_count(spark)
    return parallelism * max(
        math.ceil(total_bytes / parallelism / WORKBOOK_BYTES_PER_TASK), 1
    )


def _repartition_files(files_df: DataFrame, total_bytes: int = 0) -> DataFrame:
    """Repartition files round-robin. There are too few for hash partitioning to distribute them evenly."""
    return files_df.repartition(
        _estimate_task_count(files_df.sparkSession, total_bytes)
    )


def _split_into_blocks(
    files_df: DataFrame,
    select_areas: Callable[..., list[CellRange]],
    with_rows: bool,
    *arg_cols: str,
) -> DataFrame:
    def resolve_areas(workbook: Workbook, *args) -> list[CellRange]:
        return [
            area if with_rows else area._replace(last_row=area.header_row)
            for area in select_areas(workbook, *args)
        ]

    files_df = materialize(
        files_df.drop("listed_tables").withColumn(
            "file_no", F.monotonically_increasing_id()
        )
    )
    total_bytes, max_bytes = files_df.agg(
        F.zeroifnull(F.try_sum("size_bytes")), F.zeroifnull(F.max("size_bytes"))
    ).first()
    # Splitting a workbook in one task needs memory for all its rows and strings, however small its share of the input.
    task_budget = min(
        total_bytes / task_count(files_df.sparkSession) / 2, WORKBOOK_BYTES_PER_TASK
    )
    if max_bytes <= (size_threshold := max(SMALL_WORKBOOK_BYTES, task_budget)):
        return _split_small_workbooks(files_df, total_bytes, resolve_areas, *arg_cols)

    is_large = F.col("size_bytes").isNotNull() & (F.col("size_bytes") > size_threshold)
    large_df = files_df.filter(is_large)
    large_bytes = large_df.agg(F.zeroifnull(F.try_sum("size_bytes"))).first()[0]
    range_tasks = _estimate_task_count(files_df.sparkSession, large_bytes * _INFLATION)
    ranges_df = split_into_byte_ranges(
        _repartition_files(large_df, large_bytes),
        resolve_areas,
        *arg_cols,
        tasks=range_tasks,
    )
    large_blocks_df, fallback_df = cut_ranges(ranges_df, ROWS_PER_BLOCK)
    remaining_df = files_df.filter(~is_large).unionByName(
        large_df.join(fallback_df, "file_no", "left_semi")
    )
    remaining_blocks_df = _split_small_workbooks(
        remaining_df, total_bytes, resolve_areas, *arg_cols
    )
    return remaining_blocks_df.unionByName(
        large_blocks_df.select(remaining_blocks_df.columns)
    )


def _split_small_workbooks(
    files_df: DataFrame,
    total_bytes: int,
    select_areas: Callable[..., list[CellRange]],
    *arg_cols: str,
) -> DataFrame:
    def iter_blocks(content: bytes | None, *args) -> Iterator[tuple[dict, int]]:
        try:
            workbook = Workbook(content)
            metadata = {
                "readable": True,
                "table_names": [table.table_name for table in workbook.tables],
            }
            workbook.prepare(areas := select_areas(workbook, *args))
        except CORRUPT_WORKBOOK_ERRORS:
            yield {"readable": False, "area_no": 1, "block_no": 0}, 0
            return
        if not areas:
            yield metadata | {"area_no": 1, "block_no": 0}, 0
        for area_no, area in enumerate(areas, 1):
            for block_no, body in enumerate(workbook.blocks(area, ROWS_PER_BLOCK)):
                block_fields = {"area_no": area_no, "block_no": block_no, "body": body}
                yield metadata | area._asdict() | block_fields, len(body["xml"])

    return expand_files(
        _repartition_files(files_df.drop("file_no"), total_bytes),
        "content",
        iter_blocks,
        _BLOCK_COLUMNS,
        *arg_cols,
    )
