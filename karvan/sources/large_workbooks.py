"""Distributed parsing of workbooks that have too many rows to process in a single task.

A sheet is one compressed stream, so a single task must decompress it. That task only splits the sheet XML and the
shared strings table into byte ranges. The ranges are then distributed across all tasks, which validate them and split
them into row blocks. Finally, Spark joins each block to the shared strings that it references.
"""

import io
from collections import deque
from collections.abc import Callable, Iterator
from itertools import batched
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.runtime import materialize, task_count
from karvan.sources.blobs import expand_files
from karvan.sources.xlsx import (
    CORRUPT_WORKBOOK_ERRORS,
    CellRange,
    SheetIndex,
    Workbook,
    extract_rich_text,
)
from karvan.sources.xml_ranges import XmlRange, split_xml_list

RANGE_BYTES = 1 << 19

_AREA = "area_no int, sheet_name string, table_name string, header_row int, first_column int, last_column int"
_RANGE_COLUMNS = f"""table_names array<string>, date_styles array<boolean>, day_offset int, xml binary, before int,
    areas array<struct<{_AREA}, last_row int, header array<string>>>"""
_CUT_COLUMNS = f"""is_regular boolean, texts array<string>, {_AREA}, block_no int, xml string, row_numbers array<int>,
    string_ids array<array<int>>"""
_BLOCK = ["file_no", "area_no", "block_no"]


def split_into_byte_ranges(
    files: DataFrame,
    get_areas: Callable[..., list[CellRange]],
    *hint_columns: str,
    tasks: int | None = None,
) -> DataFrame:
    """Split sheets and shared strings into ranges of about ``RANGE_BYTES``, spread evenly over ``tasks`` partitions."""

    def split_workbook(
        content: bytes | None, *hint_values
    ) -> Iterator[tuple[dict, int]]:
        try:
            workbook = _SplitWorkbook(content)
            metadata = workbook.cell_formats() | {
                "table_names": [table.table_name for table in workbook.tables]
            }
            for part, areas in workbook.ranges(get_areas(workbook, *hint_values)):
                yield metadata | {
                    "xml": part.xml,
                    "before": part.before,
                    "areas": areas,
                }, len(part.xml)
        except CORRUPT_WORKBOOK_ERRORS:
            yield {}, 0

    ranges = expand_files(
        files, "content", split_workbook, _RANGE_COLUMNS, *hint_columns
    )
    return ranges.repartition(tasks or task_count(files.sparkSession))


def cut_ranges(ranges: DataFrame, rows_per_block: int) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``split_into_byte_ranges`` into row blocks.

    Return the blocks with their ``body`` column, and the ``file_no`` of each irregular file. A file is irregular if
    any part is corrupt or its rows are out of order. It yields no blocks and must be read whole to get its contents.
    """

    def parse_range(
        xml: bytes | None, before: int | None, areas: list[dict] | None
    ) -> Iterator[tuple[dict, int]]:
        try:
            if areas is None:
                yield {
                    "texts": [
                        extract_rich_text(element)
                        for element in ElementTree.fromstring(xml)
                    ]
                }, len(xml)
            else:
                yield from (
                    (block, len(block["xml"]))
                    for block in _iter_blocks(xml, before, areas, rows_per_block)
                )
        except CORRUPT_WORKBOOK_ERRORS:
            yield {"is_regular": False}, 0

    parsed = materialize(
        expand_files(ranges, "xml", parse_range, _CUT_COLUMNS, "before", "areas").drop(
            "areas"
        )
    )
    irregular_files = materialize(
        parsed.filter("not is_regular").select("file_no").distinct()
    )
    blocks = parsed.filter("xml is not null")
    strings = parsed.selectExpr(
        "file_no", "before", "posexplode(texts) as (place, text)"
    )
    strings = strings.selectExpr("file_no", "before + place as id", "text")
    redundant_placeholders = (
        blocks.filter("block_no > 0")
        .selectExpr("file_no", "area_no", "0 as block_no")
        .distinct()
    )
    block_strings = _lookup_shared_strings(
        blocks.join(irregular_files, "file_no", "left_anti").join(
            redundant_placeholders, _BLOCK, "left_anti"
        ),
        strings,
    )
    body_expr = "struct(xml, row_numbers, strings, date_styles, day_offset) as body"
    return (
        blocks.join(block_strings.hint("merge"), _BLOCK).selectExpr(
            "*", "true as readable", body_expr
        ),
        irregular_files,
    )


def _lookup_shared_strings(blocks: DataFrame, strings: DataFrame) -> DataFrame:
    """Return the shared strings that each block references, in a ``strings`` column.

    A block looks up each string once, so lookups per string are bounded by the number of blocks in a sheet.
    """
    buckets = blocks.selectExpr(*_BLOCK, "posexplode(string_ids) as (bucket, ids)")
    string_refs = buckets.selectExpr(*_BLOCK, "bucket", "explode_outer(ids) as id")
    resolved = string_refs.join(
        strings.hint("merge"), ["file_no", "id"], "left"
    ).repartition(*_BLOCK)
    entries = F.expr(
        "collect_list(if(text is null, null, struct(id, text))) as entries"
    )
    sorted_maps = "transform(array_sort(collect_list(struct(bucket, entries))), own -> map_from_entries(own.entries))"
    return (
        resolved.groupBy(*_BLOCK, "bucket")
        .agg(entries)
        .groupBy(*_BLOCK)
        .agg(F.expr(sorted_maps).alias("strings"))
    )


class _SplitWorkbook(Workbook):
    """A workbook that reads its sheets in byte ranges and never parses an entire sheet at once."""

    def ranges(
        self, areas: list[CellRange]
    ) -> Iterator[tuple[XmlRange, list[dict] | None]]:
        """Yield the shared string ranges, then each sheet range with the areas to extract from it and their headers."""
        if strings_path := self._parts.get("sharedStrings"):
            yield from (
                (part, None)
                for part in split_xml_list(
                    self._zip.open(strings_path), b"sst", b"si", RANGE_BYTES
                )
            )
        numbered_areas = [
            area._asdict() | {"area_no": area_no, "header": []}
            for area_no, area in enumerate(areas, 1)
        ]
        for sheet_name in self.sheets:
            sheet_areas = [
                area for area in numbered_areas if area["sheet_name"] == sheet_name
            ]
            for part in self._sheet_ranges(sheet_name):
                sheet_areas = [_attach_header(area, part) for area in sheet_areas]
                yield part, [
                    area
                    for area in sheet_areas
                    if area["header_row"] < area["last_row"]
                ]
            if sheet_areas:
                yield part, [
                    area | {"last_row": area["header_row"]} for area in sheet_areas
                ]

    def _sheet_ranges(self, sheet_name: str) -> Iterator[XmlRange]:
        return split_xml_list(
            self._zip.open(self.sheets[sheet_name]), b"sheetData", b"row", RANGE_BYTES
        )

    def _index(self, sheet_name: str) -> SheetIndex:
        """Index only the last range, since tables are listed at the end of the sheet XML."""
        return SheetIndex(
            _open_buffered_reader(deque(self._sheet_ranges(sheet_name), 1)[0].xml)
        )


def _open_buffered_reader(xml: bytes) -> io.BufferedReader:
    return io.BufferedReader(io.BytesIO(xml))


def _attach_header(area: dict, part: XmlRange) -> dict:
    if not part.before < (row_no := area["header_row"]) <= part.last:
        return area
    rows = SheetIndex(_open_buffered_reader(part.xml), part.before).rows(
        _open_buffered_reader(part.xml), row_no, row_no
    )
    return area | {"header": [row for _, row in rows]}


def _iter_blocks(
    xml: bytes, before: int, areas: list[dict], rows_per_block: int
) -> Iterator[dict]:
    """Yield a range's blocks, each numbered by its first row. A header-only area yields a placeholder, block 0."""
    index = SheetIndex(_open_buffered_reader(xml), before)
    if not index.is_ascending:
        raise ValueError("The rows are out of order")
    for area in areas:
        header = [(area["header_row"], row) for row in area["header"]]
        if area["last_row"] == area["header_row"]:
            yield area | index.block(header) | {"block_no": 0}
        for rows in batched(
            index.rows(
                _open_buffered_reader(xml), area["header_row"] + 1, area["last_row"]
            ),
            rows_per_block,
        ):
            yield area | index.block([*header, *rows]) | {"block_no": rows[0][0]}
