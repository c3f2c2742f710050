"""Tests for archive and workbook ingestion: synthetic edge cases, and sample data checked against a reference reader."""

import unicodedata
from collections import Counter

import pytest

from karvan.errors import BatchRefused
from karvan.jobs.feeds import DELIVERIES
from karvan.jobs.loads import refresh_from_sources
from karvan.operators import delivery_sheets
from karvan.operators.deliveries import RECEIVED_STATUS
from karvan.operators.delivery_sheets import FILE_PREFIX
from karvan.queries import SNAPSHOT_DATE, loads
from karvan.queries import workbooks as queries
from karvan.sources import workbooks
from karvan.sources.archives import (
    extract_archive_members,
    read_archive_files,
    read_loose_workbooks,
)
from karvan.sources.inputs import Source
from karvan.sources.sheet_xml import BLOCK_SCHEMA, parse_block_rows
from karvan.sources.xlsx import Workbook
from tests.comparing import assert_rows, read_json, to_sorted_rows, run_sql
from tests.plain_workbooks import HEADERS, read_archives
from tests.workbook_builder import (
    SPREADSHEET_NS,
    RawCell,
    Sheet,
    build_workbook,
    build_zip,
)

ZERO_WIDTH_NON_JOINER = "\N{ZERO WIDTH NON-JOINER}"
PRODUCT = HEADERS[1]
QUANTITY = HEADERS[5]
MONTH = HEADERS[10]
SHEET_PART = "xl/worksheets/sheet1.xml"


def make_filename(factory):
    return f"{FILE_PREFIX} - {factory} - 1404.xlsx"


def make_delivery_workbook(table_name, *rows, headers=HEADERS):
    cell_range = f"A8:{chr(64 + len(headers))}{8 + len(rows)}"
    return build_workbook(
        Sheet(
            "deliveries",
            dict(enumerate([headers, *rows, ["total"]], 8)),
            {table_name: cell_range},
        )
    )


@pytest.fixture
def files(frame):
    def make_files_df(*archives):
        contents = (
            archive if isinstance(archive, bytes) else build_zip(archive)
            for archive in archives
        )
        archives_df = frame(
            "delivery_archives",
            [
                (archive_id, "made-up.zip", content)
                for archive_id, content in enumerate(contents)
            ],
        )
        return delivery_sheets.find_delivery_files(extract_archive_members(archives_df))

    return make_files_df


@pytest.fixture(scope="module")
def expected(data_dir):
    return read_archives(data_dir)


@pytest.mark.parametrize(
    ("query", "report"),
    [
        (queries.list_archive_members, "members"),
        (queries.match_workbook_tables, "matches"),
        (queries.workbook_header_check, "findings"),
        (queries.read_workbook_tables, "table_cells"),
        (queries.read_workbook_sheets, "sheet_cells"),
        (queries.workbook_load_report, "outcomes"),
        (queries.rejected_sheet_cells, "rejected"),
    ],
)
def test_sample_reports_match_reference(spark, data_dir, expected, query, report):
    assert expected[report]
    assert_rows(query(spark, data_dir), expected[report])


def test_staged_sample_rows_match_reference(spark, data_dir, expected):
    assert_rows(
        loads.stage_delivery_workbooks(spark, data_dir),
        [row[2:] for row in expected["staged"]],
    )


def test_expected_files_audit_matches_reference(spark, data_dir, expected):
    file_counts = Counter(row[2] for row in expected["members"])
    expected_files = {
        name
        for (name,) in to_sorted_rows(
            run_sql("SELECT source_file FROM stg_deliveries", data_dir)
        )
    } - {None}
    present = [
        (name, "found" if name in expected_files else "unexpected", count)
        for name, count in file_counts.items()
    ]
    missing = [(name, "missing", 0) for name in expected_files - file_counts.keys()]
    assert_rows(queries.audit_expected_files(spark, data_dir), present + missing)


def test_unreadable_archives_are_reported(spark, data_dir, expected, tmp_path):
    queries.list_archive_members(spark, data_dir, str(tmp_path))
    reported = [
        (row["archive_id"],) for row in read_json(tmp_path / "unreadable_archives_json")
    ]
    assert sorted(reported) == sorted(expected["unreadable_archives"])


def test_load_report_has_outcome_for_every_delivery_file(files):
    valid_workbook = make_delivery_workbook(
        "alpha", [1, "zinc"], [" ", None, "\t"], [1, "zinc"]
    )
    # Synthetic files, deliberately corrupted for this test.
    malformed_workbook = build_workbook(
        Sheet("a", {}, {"torn": "A1:A9"}),
        replaced={SHEET_PART: "<worksheet><sheetData><row>"},
    )
    members = {
        f"a/b/{make_filename('alpha')}": (valid_workbook, "loaded", 2),
        make_filename("beta"): (valid_workbook, "no_table", 0),
        make_filename("bare"): (build_workbook(Sheet("a", {1: [1]})), "no_table", 0),
        make_filename("gamma"): (make_delivery_workbook("gamma"), "empty", 0),
        make_filename("cut"): (valid_workbook[:200], "unreadable", 0),
        make_filename("torn"): (malformed_workbook, "unreadable", 0),
        make_filename("other zip"): (build_zip({"a.txt": ""}), "unreadable", 0),
        make_filename("old").removesuffix("x"): (b"\xd0\xcf", "unreadable", 0),
        make_filename("two-part"): (valid_workbook, "no_factory", 0),
        make_filename(" "): (b"", "no_factory", 0),
    }
    ignored_members = {
        "notes.txt": "",
        f"{FILE_PREFIX}.xlsx/": "",
        f"{FILE_PREFIX} - 1404.xlsx": valid_workbook,
        "a.xlsx": valid_workbook,
    }
    archive = build_zip(
        {path: content for path, (content, _, _) in members.items()} | ignored_members
    )
    assert_rows(
        delivery_sheets.build_load_report(
            delivery_sheets.read_deliveries(files(archive, archive[:-30]))
        ),
        [
            *((0, path, *outcome) for path, (_, *outcome) in members.items()),
            (1, None, "unreadable_archive", 0),
        ],
    )


def test_selects_first_matching_table(files):
    def make_workbook(*sheets):
        return build_workbook(
            *(
                Sheet(f"s{i}", {}, dict.fromkeys(tables, "A1:A2"))
                for i, tables in enumerate(sheets)
            )
        )

    decomposed = unicodedata.normalize("NFD", "آریا")
    cases = {
        "mehr daru": (
            make_workbook([f"mehr{ZERO_WIDTH_NON_JOINER}daru"]),
            f"mehr{ZERO_WIDTH_NON_JOINER}daru",
        ),
        "Sina": (make_workbook(["lookup"], ["SINA"]), "SINA"),
        "آریا": (make_workbook([f"{decomposed}1404"]), f"{decomposed}1404"),
        "pars": (make_workbook(["x", "pars_old", "pars"], ["par"]), "pars_old"),
        "nik daru": (make_workbook(["nik_daru", "NIKDARU", "NIK DARU 2"]), None),
    }
    matches_df = delivery_sheets.find_matching_tables(
        files({make_filename(factory): case[0] for factory, case in cases.items()})
    )
    assert_rows(
        matches_df.select("factory", "table_name"),
        [(factory, case[1]) for factory, case in cases.items()],
    )


def test_repairs_headers_and_keeps_leftmost_duplicate(files):
    headers = [f" {MONTH}\n", "remarks", QUANTITY, None, QUANTITY]
    workbook = make_delivery_workbook(
        "a", ["140403.0", "x", "۱۲.۵", 1, 99], [None, "only extra"], headers=headers
    )
    files_df = files({make_filename("a"): workbook})
    findings = [
        (MONTH, "repaired"),
        ("remarks", "extra"),
        ("Column4", "extra"),
        (QUANTITY, "repeated"),
    ]
    findings += [
        (header, "missing") for header in HEADERS if header not in (MONTH, QUANTITY)
    ]
    assert_rows(
        delivery_sheets.check_headers(files_df).select("header", "finding"), findings
    )

    parsed_df = delivery_sheets.read_deliveries(files_df)
    staged_df = delivery_sheets.deliveries(parsed_df).select(
        "product_name", "delivered_quantity", "delivery_month"
    )
    assert_rows(staged_df, [("", 12, None)])
    assert_rows(
        delivery_sheets.find_rejected_cells(files_df).select("row_no", "column_name"),
        [(9, "delivery_month")],
    )
    with pytest.raises(BatchRefused, match=PRODUCT):
        delivery_sheets.validate_delivery_load(parsed_df)
    with pytest.raises(BatchRefused, match="usable"):
        delivery_sheets.validate_delivery_load(parsed_df.limit(0))


def test_parses_cell_types(files):
    rich_text = "<is><r><t>a </t></r><r><rPr/><t>b</t></r><rPh><t>x</t></rPh></is>"
    cells = {
        RawCell('t="inlineStr"', rich_text): ("text", "a b", None),
        RawCell('t="str"', "<f>A1</f><v>one_x000A_two</v>"): ("text", "one\ntwo", None),
        RawCell('t="e"', "<v>#N/A</v>"): ("text", "#N/A", None),
        RawCell('t="s"', "<v>999</v>"): ("text", "#VALUE!", None),
        RawCell("", "<f>1+1</f><v>2</v>"): ("number", None, 2.0),
        RawCell('s="3"', "<v>7</v>"): ("number", None, 7.0),
        RawCell('s="2"', "<v>45321.5</v>"): ("date", None, 45321.5),
        RawCell('t="d"', "<v>2024-01-30T12:00:00</v>"): ("date", None, 45321.5),
        False: ("boolean", None, 0.0),
        " <row> & ": ("text", " <row> & ", None),
    }
    empty_cells = ["", RawCell('s="1"', ""), RawCell("", "<f>1+1</f>")]
    rows = {
        row_no: ["left", value, "right"]
        for row_no, value in enumerate([2024, *cells, *empty_cells], 3)
    }
    workbook = build_workbook(
        Sheet("a", {1: [0, "above"], **rows, 40: [0, "below"]}, {"t": "B3:B30"})
    )
    actual_df = workbooks.read_tables(files({make_filename("a"): workbook})).drop(
        *workbooks.FILE, "table_name"
    )
    assert_rows(
        actual_df,
        [(row_no, 2, "2024", *cell) for row_no, cell in enumerate(cells.values(), 4)],
    )


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16"])
def test_reads_sheets_from_third_party_writers(files, encoding):
    sheet_xml = f"""<x:worksheet xmlns:x="{SPREADSHEET_NS}" xmlns:d="urn:drawing"><x:sheetData>
        <x:row><x:c t='inlineStr'><x:is><x:t>name</x:t></x:is></x:c></x:row><x:row/>
        <!-- <x:row r="9"> -->
        <x:row><x:c t="str"><x:v><![CDATA[<row r="1"></sheetData>]]></x:v></x:c><x:c s="1"><x:v>0</x:v></x:c></x:row>
        </x:sheetData><d:row>5</d:row></x:worksheet>"""
    workbook = build_workbook(
        Sheet("a", {}),
        replaced={SHEET_PART: sheet_xml.encode(encoding)},
        flags='<workbookPr date1904="1"/>',
    )
    cells_df = workbooks.sheet_cells(
        workbooks.read_sheets(
            workbooks.extract_sheet_blocks(files({make_filename("a"): workbook}))
        )
    )
    assert_rows(
        cells_df.drop(*workbooks.FILE, "sheet_name"),
        [
            (3, 1, "name", "text", '<row r="1"></sheetData>', None),
            (3, 2, None, "date", None, 1462.0),
        ],
    )


def test_resolves_multi_letter_columns_and_missing_cell_references(files):
    ref_attrs = ['r="Z2"', "", 'r="AZ2"', 'r="XFC2"', ""]
    cells_xml = "".join(
        f"<c {ref_attr}><v>{i}</v></c>" for i, ref_attr in enumerate(ref_attrs)
    )
    sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData><row r="2">{cells_xml}</row></sheetData></worksheet>'
    files_df = files(
        {
            make_filename("a"): build_workbook(
                Sheet("a", {}), replaced={SHEET_PART: sheet_xml}
            )
        }
    )
    cells_df = workbooks.sheet_cells(
        workbooks.read_sheets(workbooks.extract_sheet_blocks(files_df))
    )
    assert_rows(
        cells_df.select("column_no", "number_value"),
        [(26, 0), (27, 1), (52, 2), (16383, 3), (16384, 4)],
    )


def test_nonstandard_sheets_are_fully_parsed_or_reported_unreadable(files):
    def make_sheet_xml(rows_xml, before="", after=""):
        return f'{before}<worksheet xmlns="{SPREADSHEET_NS}" xmlns:x="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData>{after}</worksheet>'

    # Synthetic XML, deliberately nonstandard for this test.
    row_xml = '<row r="2"><c r="A2"><v>5</v></c></row>'
    readable = {
        "mixed prefixes": make_sheet_xml(row_xml.replace("row", "x:row")),
        "rows out of order": make_sheet_xml(f'<row r="50"/>{row_xml}'),
        "rows elsewhere": make_sheet_xml(
            row_xml,
            before='<!-- <row r="3"> -->',
            after='<extLst><row r="4"/></extLst>',
        ),
    }
    unreadable = {
        "wrapped rows": make_sheet_xml(f"<x:other>{row_xml}</x:other>"),
        "own entities": make_sheet_xml(
            row_xml.replace("5", "&e;"), before='<!DOCTYPE worksheet [<!ENTITY e "5">]>'
        ),
    }
    table_sheet = Sheet("a", {}, {"t": "A1:A9"})
    cases = readable | unreadable
    files_df = files(
        {
            make_filename(case): build_workbook(table_sheet, replaced={SHEET_PART: xml})
            for case, xml in cases.items()
        }
    )
    cells_df = workbooks.read_tables(files_df).select("member_path", "number_value")
    assert_rows(cells_df, [(make_filename(case), 5) for case in readable])
    assert_rows(
        workbooks.extract_table_blocks(files_df)
        .filter("not readable")
        .select("factory"),
        zip(unreadable),
    )


def test_missing_short_and_empty_sheets_are_reported(files):
    workbooks_by_outcome = {
        "loaded": build_workbook(
            Sheet("first", {5: [1]}), Sheet("wanted", {3: ["h"], 4: [2]})
        ),
        "missing_sheet": build_workbook(Sheet("other", {3: ["h"], 4: [1]})),
        "short_sheet": build_workbook(Sheet("wanted", {1: ["title"]})),
        "empty_sheet": build_workbook(Sheet("wanted", {3: ["h"], 4: [""]})),
        "unreadable": b"",
    }
    files_df = files(
        {
            make_filename(outcome): workbook
            for outcome, workbook in workbooks_by_outcome.items()
        }
    )
    parsed_df = workbooks.read_sheets(
        workbooks.extract_sheet_blocks(files_df, "wanted", skip_rows=2)
    )
    assert_rows(
        workbooks.build_sheet_report(parsed_df),
        [(0, make_filename(outcome), outcome) for outcome in workbooks_by_outcome],
    )
    assert_rows(
        workbooks.sheet_cells(parsed_df).select("header", "number_value"), [("h", 2.0)]
    )


def test_large_workbook_is_fully_parsed_across_multiple_partitions(files):
    row_count = 20 * workbooks.ROWS_PER_BLOCK + 1
    rows = ([i, f"product {i}", *[1] * 4] for i in range(row_count))
    parsed_df = delivery_sheets.read_deliveries(
        files({make_filename("a"): make_delivery_workbook("a", *rows)})
    )
    actual_rows = to_sorted_rows(
        parsed_df.selectExpr(
            "row_no", "drug_code", "product_name", "spark_partition_id()"
        )
    )
    assert [row[:3] for row in actual_rows] == [
        (i + 9, str(i), f"product {i}") for i in range(row_count)
    ]
    assert len({row[3] for row in actual_rows}) > 1


def test_reads_archives_and_standalone_workbooks_from_directory(spark, tmp_path):
    workbook = make_delivery_workbook("a", [1, "zinc"])
    (tmp_path / make_filename("a")).write_bytes(workbook)
    (tmp_path / "all.zip").write_bytes(build_zip({make_filename("a"): workbook}))
    input_dir = str(tmp_path)
    for members_df in (
        read_loose_workbooks(spark, input_dir),
        extract_archive_members(read_archive_files(spark, input_dir)),
    ):
        deliveries_df = delivery_sheets.deliveries(
            delivery_sheets.read_deliveries(
                delivery_sheets.find_delivery_files(members_df)
            )
        )
        assert_rows(
            deliveries_df.select("source_file", "product_name"),
            [(make_filename("a"), "zinc")],
        )


def test_single_partition_input_is_repartitioned_for_extraction(frame):
    archives_df = frame(
        "delivery_archives",
        [
            (archive_id, "made-up.zip", build_zip({"a.xlsx": ""}))
            for archive_id in range(40)
        ],
    )
    assert (
        extract_archive_members(archives_df.coalesce(1))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 4
    )


def test_unmatched_files_and_tables_are_not_split_into_blocks(files):
    lookup_sheet = Sheet(
        "lookup", {row_no: [1] for row_no in range(1, 2000)}, {"codes": "A1:A2000"}
    )
    sheets = lookup_sheet, Sheet("main", {1: ["h"], 2: [1]}, {"a": "A1:A2"})
    workbook = Workbook(build_workbook(*sheets))
    workbook.prepare(workbook.tables[1:])
    assert list(workbook._indexes) == ["main"]

    # Deliberately corrupt the unselected lookup sheet for this test.
    corrupt_workbook = build_workbook(
        *sheets, replaced={"xl/worksheets/sheet2.xml": "<worksheet><sheetData>"}
    )
    files_df = files(
        {
            make_filename("a"): build_workbook(*sheets),
            make_filename("a-a"): build_workbook(*sheets),
            f"old/{make_filename('a')}": corrupt_workbook,
        }
    )
    blocks_df = delivery_sheets.read_factory_tables(files_df).select(
        "member_path", "readable", "table_name"
    )
    assert_rows(
        blocks_df,
        [
            (make_filename("a"), True, "a"),
            (make_filename("a-a"), False, None),
            (f"old/{make_filename('a')}", False, None),
        ],
    )


def test_feed_loads_from_catalog_with_archives_or_standalone_workbooks(
    spark, frame, calendar, warehouse, tmp_path
):
    spark.sql("CREATE DATABASE site")
    calendar.write.saveAsTable("site.dim_date")
    frame("dim_product", [(1, "zinc", None)]).write.saveAsTable("site.dim_product")
    frame("dim_distributor", [(7, "north")]).write.saveAsTable("site.dim_distributor")
    workbook = make_delivery_workbook(
        "a",
        *(
            [
                0,
                "zinc",
                "north",
                0,
                0,
                quantity,
                *[0] * 4,
                140403,
                *[0] * 3,
                RECEIVED_STATUS,
            ]
            for quantity in (3, 4)
        ),
    )
    (input_dir := tmp_path / "inbox" / "any depth").mkdir(parents=True)
    (input_dir / make_filename("a")).write_bytes(workbook)
    (input_dir / "all.zip").write_bytes(build_zip({make_filename("a"): workbook}))
    (input_dir / "broken.zip").write_bytes(b"made-up damage")

    for source_type in ("zip_folder", "workbook_folder"):
        sources = Source("catalog", "site"), Source(source_type, str(input_dir.parent))
        report = refresh_from_sources(
            warehouse, SNAPSHOT_DATE, *sources, feeds=[DELIVERIES]
        )
        assert_rows(
            report, [(DELIVERIES.batch_type, source_type, "SUCCESS", 2, 1, 3.5)]
        )


def test_plain_cell_fast_path_matches_xml_parser(frame):
    # Synthetic cells that deliberately cover edge cases.
    cell_attrs = [
        "",
        ' t="s"',
        ' s="1"',
        ' t="n" s="1"',
        ' s="0" t="b"',
        ' t="d"',
        ' t="str"',
        ' t="inlineStr"',
    ]
    values = [
        "",
        "0",
        " 1 ",
        "1e3",
        "NaN",
        "true",
        "2024-01-30",
        " ",
        "a\n&amp;lt; &lt;row&gt; &quot;&apos;$1\\ é😀",
    ]
    contents = [
        "",
        "<f>A1&lt;2</f>",
        *(f'<f t="shared" si="0"/><v>{value}</v>' for value in values),
    ]
    contents += [f'<is><t xml:space="preserve">{value}</t></is>' for value in values]
    rows = [
        "".join(
            f'<c r="A{chr(65 + i)}1"{attrs}>{text}</c>'
            for i, text in enumerate(contents)
        )
        for attrs in cell_attrs
    ]
    rows_xml = "".join(
        f'<row spans="1:2">{row}\n<c r="XFD1" s="1"/></row>' for row in rows
    )

    def parse_rows(xml):
        block = {
            "xml": xml,
            "row_numbers": list(range(len(rows))),
            "strings": [[(0, "shared")]],
            "day_offset": 0,
        }
        blocks_df = frame(
            f"body {BLOCK_SCHEMA}", [(block | {"date_styles": [False, True]},)]
        )
        return blocks_df.select(parse_block_rows("body")).first()[0]

    xml_parser_rows = parse_rows(
        f"<sheetData><!-- other markup -->{rows_xml}</sheetData>"
    )
    assert {cell.kind for row in xml_parser_rows for cell in row.cells if cell} == {
        "text",
        "number",
        "date",
        "boolean",
    }
    assert parse_rows(f"<sheetData>{rows_xml}</sheetData>") == xml_parser_rows
    # The XML parser would reject an unclosed block, so this confirms that the fast path is used.
    assert parse_rows(f"<sheetData>{rows_xml}") == xml_parser_rows


def test_decodes_character_references_and_normalizes_line_endings(files):
    expected_by_raw_text = {"&#1705;&#x41;": "کA", "one\r\ntwo": "one\ntwo"}
    input_workbooks = (
        build_workbook(
            Sheet("a", {2: [RawCell('t="str"', f"<v>{text}</v>")]}, {"t": "A1:A2"})
        )
        for text in expected_by_raw_text
    )
    cells_df = workbooks.read_tables(
        files(*({make_filename("a"): workbook} for workbook in input_workbooks))
    )
    assert_rows(
        cells_df.select("archive_id", "text_value"),
        enumerate(expected_by_raw_text.values()),
    )


def test_small_files_are_partitioned_by_total_size_not_file_count(
    spark, tmp_path, monkeypatch
):
    for i in range(300):
        (tmp_path / f"{i}.xlsx").write_bytes(b"made up")
    files_df = read_loose_workbooks(spark, str(tmp_path))
    assert (
        files_df.rdd.getNumPartitions() == 4
        and files_df.filter("length(content) = 7").count() == 300
    )
    monkeypatch.setattr("karvan.sources.archives.FILE_BYTES_PER_TASK", 50 * 7)
    assert read_loose_workbooks(spark, str(tmp_path)).rdd.getNumPartitions() == 6
