"""Naive single-process reference reader for the sample archives. Shares no logic with the library."""

import io
import posixpath
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from karvan.operators.delivery_sheets import FILE_PREFIX
from karvan.schemas import DELIVERY_SHEET_FIELDS

HEADERS = [header for header, _, _ in DELIVERY_SHEET_FIELDS]


def read_archives(data_dir: str) -> dict[str, list[tuple]]:
    """Read the archives and return the expected rows, keyed by report name."""
    results = defaultdict(list)
    for archive in pq.read_table(f"{data_dir}/delivery_archives.parquet").to_pylist():
        try:
            zip_file = ZipFile(io.BytesIO(archive["zip_bytes"]))
        except BadZipFile:
            results["unreadable_archives"].append((archive["archive_id"],))
            continue
        for path in zip_file.namelist():
            file_name = path.split("/")[-1]
            if (
                FILE_PREFIX in file_name
                and file_name.endswith((".xlsx", ".xls"))
                and file_name != f"{FILE_PREFIX} - 1404.xlsx"
            ):
                for report, row in _read_file(file_name, zip_file.read(path)):
                    results[report].append((archive["archive_id"], path, *row))
    return results


def _read_file(file_name, content):
    parts = [
        part.strip()
        for part in file_name.rsplit(".", 1)[0].split(FILE_PREFIX)[-1].split("-")
    ]
    factory = (
        parts[1] or None
        if len(parts) == 3 and not parts[0] and parts[2].isdecimal()
        else None
    )
    yield "members", (file_name, len(content), factory)
    try:
        sheets = list(_iter_sheets(ZipFile(io.BytesIO(content))))
    except BadZipFile:
        yield "outcomes", ("unreadable" if factory else "no_factory", 0)
        return

    first_sheet_name, first_sheet_cells, _ = sheets[0]
    for (row, column), cell in first_sheet_cells.items():
        if row > 8:
            yield "sheet_cells", (
                first_sheet_name,
                row,
                column,
                first_sheet_cells.get((8, column), (None, None))[1],
                *cell,
            )

    tables = []
    for sheet, cells, table_ranges in sheets:
        for table, (top, left), (bottom, right) in table_ranges:
            headers = {
                n: _cell_to_text(cells.get((top, n))) or f"Column{n}"
                for n in range(left, right + 1)
            }
            body = {
                coord: cell
                for coord, cell in cells.items()
                if top < coord[0] <= bottom and coord[1] in headers
            }
            tables.append((sheet, table, headers, body))
            for (row, column), cell in body.items():
                yield "table_cells", (table, row, column, headers[column], *cell)
    if not factory:
        yield "outcomes", ("no_factory", 0)
        return
    sheet, table, headers, body = next(
        (t for t in tables if _is_fuzzy_match(factory, t[1])), [None] * 4
    )
    yield "matches", (factory, sheet, table, len(tables))
    yield from (
        _read_table(file_name, headers, body)
        if table
        else [("outcomes", ("no_table", 0))]
    )


def _read_table(file_name, headers, body):
    normalized = {
        column: unicodedata.normalize("NFC", header.strip())
        for column, header in headers.items()
    }
    findings = {
        (header, "missing") for header in HEADERS if header not in normalized.values()
    }
    findings |= {
        (header, "extra") for header in normalized.values() if header not in HEADERS
    }
    findings |= {
        (header, "repaired")
        for n, header in normalized.items()
        if header in HEADERS and header != headers[n]
    }
    findings |= {
        (header, "repeated")
        for header, count in Counter(normalized.values()).items()
        if count > 1
    }
    yield from (("findings", finding) for finding in findings)

    columns = [
        min((n for n in normalized if normalized[n] == header), default=None)
        for header in HEADERS
    ]
    staged_count = 0
    for row in sorted({row for row, _ in body}):
        cells = [body.get((row, column)) for column in columns]
        if any(_cell_to_text(cell).strip() for cell in cells):
            values = [
                _cast_cell(cell, column, dtype)
                for cell, (_, column, dtype) in zip(cells, DELIVERY_SHEET_FIELDS)
            ]
            staged_count += 1
            yield "staged", (file_name, *values)
            for cell, value, (_, column, _) in zip(
                cells, values, DELIVERY_SHEET_FIELDS
            ):
                if value is None and _cell_to_text(cell).strip():
                    yield "rejected", (row, column, *cell)
    yield "outcomes", ("loaded" if staged_count else "empty", staged_count)


def _is_fuzzy_match(left, right):
    left, right = left.strip(), right.strip()
    a, b = (
        "".join(char for char in name if unicodedata.category(char) != "Cf")
        for name in (left, right)
    )
    forms = ("NFC", "NFD", "NFKC", "NFKD")
    pairs = [
        (a, b),
        *(
            [unicodedata.normalize(form, name) for name in (left, right)]
            for form in forms
        ),
    ]
    return (
        a.replace(" ", "") == b.replace(" ", "")
        or a.lower() == b.lower()
        or any(x in y or y in x for x, y in pairs)
    )


def _cell_to_text(cell):
    if cell and cell[0] == "boolean":
        return str(bool(cell[2]))
    if cell and cell[0] == "date":
        return str(datetime(1899, 12, 30) + timedelta(seconds=round(cell[2] * 86_400)))
    return "" if cell is None else cell[1] or str(cell[2]).removesuffix(".0")


def _cast_cell(cell, column, dtype):
    if dtype == "string":
        return _cell_to_text(cell)
    cell = ("number", *cell[1:]) if cell and cell[0] == "boolean" else cell
    text = _cell_to_text(cell).strip()
    try:
        if dtype == "date":
            if cell and cell[0] in ("date", "number"):
                parsed_date = date(1899, 12, 30) + timedelta(int(cell[2]))
            else:
                parsed_date = date(
                    *map(
                        int,
                        text.replace("T", " ")
                        .split(" ")[0]
                        .replace("/", "-")
                        .split("-"),
                    )
                )
            return parsed_date if 1678 <= parsed_date.year <= 2261 else None
        if cell and cell[0] in ("text", "number"):
            value = (
                int(text)
                if cell[0] == "text" and column == "delivery_month"
                else int(Decimal(text))
            )
            return (
                value if value.bit_length() < (32 if dtype == "int" else 64) else None
            )
    except (ArithmeticError, TypeError, ValueError):
        return None
    return None


def _iter_sheets(workbook):
    def read_elements(part, tag):
        return (
            minidom.parseString(workbook.read(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            text.data
            for element in node.getElementsByTagName(tag)
            for text in element.childNodes
        )

    def resolve_target(part, node):
        directory, name = posixpath.split(part)
        rels = {
            rel.getAttribute("Id"): rel
            for rel in read_elements(f"{directory}/_rels/{name}.rels", "Relationship")
        }
        path = rels[node.getAttribute("r:id")].getAttribute("Target")
        return (
            path[1:]
            if path.startswith("/")
            else posixpath.normpath(f"{directory}/{path}")
        )

    def parse_cell_ref(cell_ref):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell_ref).groups()
        return int(row), sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )

    shared_strings = [
        get_text(string, "t") for string in read_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in read_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        part, cells = resolve_target("xl/workbook.xml", sheet), {}
        for cell in read_elements(part, "c"):
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v") or get_text(cell, "t")
            value = shared_strings[int(value)] if cell_type == "s" else value
            if value and cell_type in ("", "n", "b"):
                is_date = format_ids[int(cell.getAttribute("s") or 0)] in (
                    "14",
                    "22",
                    "164",
                )
                cell_type = (
                    "boolean" if cell_type == "b" else "date" if is_date else "number"
                )
                cells[parse_cell_ref(cell.getAttribute("r"))] = (
                    cell_type,
                    None,
                    float(value),
                )
            elif value:
                cells[parse_cell_ref(cell.getAttribute("r"))] = ("text", value, None)
        tables = [
            read_elements(resolve_target(part, table_part), "table")[0]
            for table_part in read_elements(part, "tablePart")
        ]
        table_ranges = [
            (
                table.getAttribute("name"),
                *map(parse_cell_ref, table.getAttribute("ref").split(":")),
            )
            for table in tables
        ]
        yield sheet.getAttribute("name"), cells, table_ranges
