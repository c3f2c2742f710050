"""Tests that byte-range reads of workbooks and archives match whole-file reads."""

import io
import random
import statistics
from contextlib import redirect_stdout
from datetime import date
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest
from pyspark.sql import functions as F

from karvan.sources import archives, large_workbooks, workbooks
from karvan.sources.archives import (
    extract_archive_members,
    read_archive_files,
    read_archive_folder,
)
from karvan.sources.xml_ranges import split_xml_list
from tests.comparing import assert_rows, to_sorted_rows
from tests.workbook_builder import SPREADSHEET_NS, Sheet, build_workbook, build_zip

SHEET_PART = "xl/worksheets/sheet1.xml"


def make_archive_members(frame, workbooks_by_name: dict[str, bytes]):
    members = {f"{name}.xlsx": content for name, content in workbooks_by_name.items()}
    return extract_archive_members(
        frame("delivery_archives", [(None, "made-up.zip", build_zip(members))])
    )


def make_long_sheet(rows: int, **tables: str) -> Sheet:
    values = {
        n: [n, f"lot {n}", f"<row> {n % 7}", date(2025, 1, 1), n % 2 == 0, ""]
        for n in range(1, rows)
        if n % 11
    }
    return Sheet("long", values, tables)


@pytest.mark.parametrize("seed", range(30))
def test_xml_ranges_contain_each_row_once_and_preserve_row_numbers(seed):
    # Synthetic XML that deliberately exercises parser edge cases.
    rng = random.Random(seed)
    items = []
    row_numbers = [0]
    row_contents = [
        "",
        "<!-- <row r='1'> -->",
        "<![CDATA[</list><row>]]>",
        "<?a <row> ?>",
        "a:row <rows/>",
        "x" * 400,
    ]
    for _ in range(rng.randint(0, 80)):
        row_numbers.append(row_numbers[-1] + (step := rng.choice([1, 1, 5])))
        tag = rng.choice(["row", "p:row"])
        attributes = f' spans="1" r = "{row_numbers[-1]}"' * (step > 1)
        items.append(
            f"<{tag}{attributes}"
            + (f">{rng.choice(row_contents)}</{tag}>" if rng.random() < 0.8 else "/>")
        )
    document = f'<?xml version="1.0"?><!-- <list> --><all xmlns:p="p"><list>{"".join(items)}</list><row/></all>'

    parsed_numbers = [0]
    for previous_row, last_row, xml in split_xml_list(
        io.BytesIO(document.encode()), b"list", b"row", rng.randint(70, 300)
    ):
        assert previous_row == parsed_numbers[-1]
        for item in ElementTree.fromstring(xml).find("list"):
            parsed_numbers.append(int(item.get("r", parsed_numbers[-1] + 1)))
        assert last_row == parsed_numbers[-1] and len(xml) < 1200
    assert parsed_numbers == row_numbers


def test_range_reads_match_whole_file_reads_for_valid_and_corrupt_workbooks(
    frame, monkeypatch
):
    def build_patched_workbook(part: str, old: bytes, new: bytes) -> bytes:
        xml = ZipFile(io.BytesIO(base_workbook)).read(part)
        assert old in xml
        return build_workbook(*sheets, replaced={part: xml.replace(old, new)})

    def read_cells_and_headers() -> tuple[list, list]:
        headers_df = workbooks.extract_table_blocks(
            files_df, with_rows=False
        ).selectExpr("member_path", "readable", "table_name")
        return to_sorted_rows(workbooks.read_tables(files_df)), to_sorted_rows(
            headers_df
        )

    tables = {
        "lower": "A200:F390",
        "upper": "B8:E150",
        "headless": "A22:B30",
        "beyond": "A900:A999",
    }
    sheets = Sheet("short", {1: ["h"], 2: ["x"]}, {"first": "A1:A2"}), make_long_sheet(
        400, **tables
    )
    base_workbook = build_workbook(*sheets)
    inline_rows = '<x:row><x:c t="str"><x:v><![CDATA[<row>]]></x:v></x:c></x:row>' * 300
    unnumbered_xml = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>{inline_rows}</x:sheetData></x:worksheet>'
    # Synthetic workbooks that deliberately cover edge cases and corruption.
    workbooks_by_name = {
        "plain": base_workbook,
        "unnumbered": build_workbook(
            *sheets,
            replaced={SHEET_PART: unnumbered_xml},
            flags='<workbookPr date1904="1"/>',
        ),
        "wide": build_workbook(
            *sheets, replaced={SHEET_PART: unnumbered_xml.encode("utf-16")}
        ),
        "late header": build_patched_workbook(
            SHEET_PART, b'<row r="300">', b'<row r="22">'
        ),
        "torn rows": build_patched_workbook(
            SHEET_PART, b'<row r="395">', b'<row r="395"><c>'
        ),
        "torn strings": build_patched_workbook(
            "xl/sharedStrings.xml", b"lot 333<", b"lot & 333<"
        ),
        "cut short": base_workbook[:-40],
    }
    files_df = make_archive_members(frame, workbooks_by_name)
    cells, headers = read_cells_and_headers()
    assert {path for path, readable, _ in headers if not readable} == {
        f"{name}.xlsx" for name in list(workbooks_by_name)[-3:]
    }

    def spy_cut_ranges(*args):
        blocks_df, fallback_df = large_workbooks.cut_ranges(*args)
        fallback_counts.append(fallback_df.count())
        return blocks_df, fallback_df

    fallback_counts = []
    monkeypatch.setattr(workbooks, "cut_ranges", spy_cut_ranges)
    monkeypatch.setattr(workbooks, "SMALL_WORKBOOK_BYTES", 0)
    monkeypatch.setattr(workbooks, "task_count", lambda _: 8)
    monkeypatch.setattr(large_workbooks, "RANGE_BYTES", 3000)
    assert read_cells_and_headers() == (cells, headers)
    assert fallback_counts == [4, 4]


def test_large_workbook_ranges_are_balanced_across_partitions(frame, monkeypatch):
    monkeypatch.setattr(large_workbooks, "RANGE_BYTES", 50_000)
    files_df = make_archive_members(
        frame, {"hot": build_workbook(make_long_sheet(8000, all="A1:F8000"))}
    )
    ranges_df = large_workbooks.split_into_byte_ranges(
        files_df, lambda workbook: workbook.tables
    )
    partition_sizes = [
        row[1]
        for row in ranges_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("xml")))
        .collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 1.3 * statistics.median(
        partition_sizes
    )


def test_large_archive_is_split_across_tasks_without_a_full_read(
    spark, tmp_path, monkeypatch
):
    def readinto_with_limit(file, buffer):
        file.fetched = getattr(file, "fetched", 0) + (
            bytes_read := original_readinto(file, buffer)
        )
        assert file.fetched < len(archive) / 2
        return bytes_read

    workbooks_by_path = {
        f"a/{i} é.xlsx": build_workbook(make_long_sheet(200 + i, own="A1:B9"))
        for i in range(24)
    }
    archive = build_zip(workbooks_by_path | {"notes.txt": "made up", "folder/": ""})
    original_readinto = archives.RemoteFile.readinto
    (folder := tmp_path / "odd %41 name").mkdir()
    # The second archive is deliberately truncated.
    for name, content in {
        "large": archive,
        "broken": archive[:-30],
        "small": build_zip({"b.xlsx": ""}),
    }.items():
        (folder / f"{name}.zip").write_bytes(content)
    monkeypatch.setattr(archives, "WHOLE_ARCHIVE_BYTES", 1000)
    monkeypatch.setattr(archives.RemoteFile, "readinto", readinto_with_limit)

    members_df = read_archive_folder(spark, str(tmp_path))
    assert_rows(
        members_df,
        to_sorted_rows(
            extract_archive_members(read_archive_files(spark, str(tmp_path)))
        ),
    )
    assert (
        members_df.filter("size_bytes > 1000")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 4
    )


def test_udf_receives_one_archive_at_a_time(frame):
    rows = [
        (archive_id, "made-up.zip", build_zip({"a.xlsx": b"x", "b.xlsx": b"y"}))
        for archive_id in [*range(30), 7, None]
    ]
    members_df = extract_archive_members(frame("delivery_archives", rows))
    assert_rows(
        members_df.select("archive_id", "content"),
        [(row[0], content) for row in rows for content in (b"x", b"y")],
    )
    with redirect_stdout(io.StringIO()) as query_plan:
        members_df.explain()
    assert (
        "FlatMapGroupsInArrow [archive_id" in query_plan.getvalue()
        and query_plan.getvalue().count("Exchange") == 1
    )


def test_partition_count_scales_with_total_workbook_size(frame, monkeypatch):
    workbook = build_workbook(make_long_sheet(5, lots="A1:F4"))
    files_df = make_archive_members(frame, {f"book {i}": workbook for i in range(24)})
    monkeypatch.setattr(workbooks, "WORKBOOK_BYTES_PER_TASK", 2 * len(workbook))
    blocks_df = workbooks.extract_table_blocks(files_df)
    assert (
        blocks_df.rdd.getNumPartitions() == 12
        and blocks_df.filter("body is not null").count() == 24
    )


def test_large_workbook_is_split_regardless_of_its_share_of_input(frame, monkeypatch):
    def spy_cut_ranges(ranges_df, rows_per_block):
        calls.append(
            (
                to_sorted_rows(ranges_df.select("member_path").distinct()),
                ranges_df.rdd.getNumPartitions(),
            )
        )
        return large_workbooks.cut_ranges(ranges_df, rows_per_block)

    large, small = (
        build_workbook(make_long_sheet(rows, lots=f"A1:F{rows}")) for rows in (60, 10)
    )
    assert len(large) < 40 * len(small) / 8
    files_df = make_archive_members(
        frame, {"large": large} | {f"small {i}": small for i in range(40)}
    )
    cells = to_sorted_rows(workbooks.read_tables(files_df))
    calls = []
    monkeypatch.setattr(workbooks, "cut_ranges", spy_cut_ranges)
    monkeypatch.setattr(workbooks, "SMALL_WORKBOOK_BYTES", 0)
    monkeypatch.setattr(workbooks, "WORKBOOK_BYTES_PER_TASK", len(large) - 1)
    monkeypatch.setattr(large_workbooks, "RANGE_BYTES", 1000)
    assert_rows(workbooks.read_tables(files_df), cells)
    assert calls == [([("large.xlsx",)], 12)]
