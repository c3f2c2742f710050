"""A minimal .xlsx (ECMA-376) reader that locates sheets and tables and splits them into blocks of rows."""

import codecs
import io
import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, reduce
from itertools import batched, chain, pairwise
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat
from zipfile import ZipFile

from karvan.sources.blobs import ZIP_ERRORS

MAX_ROW, MAX_COLUMN = 1_048_576, 16_384
CORRUPT_WORKBOOK_ERRORS = (
    *ZIP_ERRORS,
    AttributeError,
    expat.ExpatError,
    LookupError,
    ElementTree.ParseError,
    TypeError,
)

# Ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DAYS_FROM_1900_TO_1904 = 1462
_CHUNK_BYTES = 1 << 16
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
# Strings escape some characters in the form _x000D_. In sheet XML, only those that are legal in XML are unescaped.
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_ESCAPED_IN_CELLS = re.compile(r"_x(000[9AD]|005F)_")
# Captures the string id of every shared-string cell. A false positive only includes an unused string.
_STRING_ID = re.compile(
    r"""t\s*=\s*["']s["'].*?>\s*([0-9]{1,9})\s*</(?:[\w.-]+:)??v\s*>""", re.DOTALL
)


class CellRange(NamedTuple):
    """A worksheet range whose first row is the header. Row and column numbers are 1-based."""

    sheet_name: str
    table_name: str | None
    header_row: int
    last_row: int = MAX_ROW
    first_column: int = 1
    last_column: int = MAX_COLUMN


class SheetIndex:
    """An index of row byte offsets in a sheet's XML. Building it also validates that the XML is well-formed."""

    def __init__(self, xml: BinaryIO, prev_row_no: int = 0):
        self.is_ascending = True
        self._row_no = prev_row_no
        self.table_links: list[str] = []
        self.prefixes: dict[str | None, str] = {}
        self._rows: list[tuple[int, int]] = []
        self._open_tags: list[str] = []
        utf16_encoding = {
            codecs.BOM_UTF16_LE: "utf-16-le",
            codecs.BOM_UTF16_BE: "utf-16-be",
        }.get(xml.peek(2)[:2])
        self._encoding = utf16_encoding or "utf-8"
        self._parser = parser = expat.ParserCreate(
            "utf-16" if utf16_encoding else "utf-8", "}", intern=None
        )
        parser.StartElementHandler, parser.EndElementHandler = (
            self._enter,
            self._open_tags.remove,
        )
        parser.StartNamespaceDeclHandler, parser.StartDoctypeDeclHandler = (
            self.prefixes.setdefault,
            _reject_doctype,
        )
        if utf16_encoding:
            parser.ParseFile(xml)
        else:
            self._parse_skipping_cells(xml)

    def rows(
        self, xml: BinaryIO, first_row: int, last_row: int
    ) -> Iterator[tuple[int, str]]:
        """Yield the number and XML of rows ``first_row`` through ``last_row``, reading from the start of the sheet."""
        position = 0
        for (row_no, start), (_, end) in pairwise([*self._rows, (None, None)]):
            if first_row <= row_no <= last_row:
                xml.read(start - position)
                row_xml = xml.read(end and end - start).decode(self._encoding)
                position = end
                yield row_no, (
                    row_xml
                    if end
                    else row_xml.rpartition("sheetData")[0].rpartition("</")[0]
                )

    def block(self, rows: list[tuple[int, str]]) -> dict:
        """Build a standalone XML document from ``rows``, with the bucketed ids of the shared strings they reference."""
        namespaces = "".join(
            f' xmlns:{prefix}="{prefix}"'
            for prefix in self.prefixes
            if prefix not in (None, "xml")
        )
        xml = _ESCAPED_IN_CELLS.sub(r"&#x\1;", "".join(row for _, row in rows))
        string_ids = set(map(int, set(_STRING_ID.findall(xml))))
        buckets = [[] for _ in range(len(string_ids) // 4 + 1)]
        for string_id in sorted(string_ids):
            buckets[string_id % len(buckets)].append(string_id)
        row_numbers = [row_no for row_no, _ in rows]
        return {
            "xml": f"<sheetData{namespaces}>{xml}</sheetData>",
            "row_numbers": row_numbers,
            "string_ids": buckets,
        }

    def _parse_skipping_cells(self, xml: BinaryIO) -> None:
        """Parse and validate the whole sheet, disabling callbacks for runs of cells that cannot contain a row end tag."""
        parser, offset = self._parser, 0
        while chunk := xml.read(_CHUNK_BYTES):
            consumed = end = 0
            while (start := chunk.find(b"<c ", end)) >= 0 and (
                end := chunk.find(b"row", start)
            ) >= 0:
                parser.Parse(chunk[consumed:start])
                handler = parser.EndElementHandler
                is_in_row = parser.StartElementHandler is None
                consumed = start
                # The parser may have buffered tags whose callbacks have not fired yet.
                if is_in_row and parser.CurrentByteIndex == offset + start:
                    parser.EndElementHandler = None
                    parser.Parse(chunk[start:end])
                    parser.EndElementHandler, consumed = handler, end
            parser.Parse(chunk[consumed:])
            offset += len(chunk)
        parser.Parse(b"", True)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = _local_name(self._open_tags[1]) if len(self._open_tags) == 2 else None
        if parent == "sheetData":
            self._enter_row(tag, int(attributes.get("r", self._row_no + 1)))
            return
        if parent == "tableParts":
            self.table_links.append(_get_relationship_id(attributes))
        self._open_tags.append(tag)

    def _enter_row(self, row_tag: str, row_no: int) -> None:
        """Record a row's byte offset and disable start-element callbacks within it to skip its cells' attributes."""

        def handle_end_tag(tag: str) -> None:
            if tag == row_tag:
                self._parser.StartElementHandler, self._parser.EndElementHandler = (
                    self._enter,
                    self._open_tags.remove,
                )

        if _local_name(row_tag) != "row" or not 1 <= row_no <= MAX_ROW:
            raise ValueError(f"A sheet cannot hold a {row_tag} numbered {row_no}")
        self.is_ascending, self._row_no = (
            self.is_ascending and row_no > self._row_no,
            row_no,
        )
        self._rows.append((row_no, self._parser.CurrentByteIndex))
        self._parser.StartElementHandler, self._parser.EndElementHandler = (
            None,
            handle_end_tag,
        )


class Workbook:
    """A reader for a workbook's sheets and named tables. Opening it loads only the small metadata parts."""

    def __init__(self, content: bytes):
        self._zip = ZipFile(io.BytesIO(content))
        workbook_part = dict(self._links("").values())["officeDocument"]
        self._book, rels = self._xml(workbook_part), self._links(workbook_part)
        self.sheets = {
            sheet.get("name"): rels[_get_relationship_id(sheet.attrib)][1]
            for sheet in self._book.find("{*}sheets")
        }
        self._parts = dict(rels.values())
        self._indexes = {}

    @cached_property
    def tables(self) -> list[CellRange]:
        """The named tables in workbook order. Only sheets with multiple tables are parsed, to determine their order."""
        all_tables = []
        for sheet_name in self.sheets:
            sheet_tables = self._tables_of(sheet_name)
            ordered_ids = (
                self._index(sheet_name).table_links if len(sheet_tables) > 1 else []
            )
            all_tables += [
                sheet_tables[rel_id] for rel_id in ordered_ids or sheet_tables
            ]
        return all_tables

    def table_names(self) -> list[str]:
        """Return the table names in no particular order, without reading any sheet."""
        return [
            table.table_name
            for sheet in self.sheets
            for table in self._tables_of(sheet).values()
        ]

    def prepare(self, areas: Iterable[CellRange]) -> None:
        """Prepare ``areas`` for splitting. Raise if any sheet is corrupt, so that a corrupt file emits no rows."""
        for area in areas:
            self._index(area.sheet_name)
        for sheet_name in self.sheets.keys() - self._indexes.keys():
            parser = expat.ParserCreate(namespace_separator="}")
            parser.StartDoctypeDeclHandler = _reject_doctype
            parser.ParseFile(self._zip.open(self.sheets[sheet_name]))
        shared_strings = (
            self._xml(self._parts["sharedStrings"])
            if "sharedStrings" in self._parts
            else []
        )
        self._strings, self._formats = [
            extract_rich_text(element) for element in shared_strings
        ], self.cell_formats()

    def cell_formats(self) -> dict:
        uses_1904_dates = any(
            props.get("date1904") in ("1", "true")
            for props in self._book.iterfind("{*}workbookPr")
        )
        date_styles = (
            _detect_date_styles(self._xml(self._parts["styles"]))
            if "styles" in self._parts
            else []
        )
        return {
            "date_styles": date_styles,
            "day_offset": _DAYS_FROM_1900_TO_1904 if uses_1904_dates else 0,
        }

    def blocks(self, area: CellRange, rows_per_block: int) -> Iterator[dict]:
        """Yield a prepared range as one or more ``sheet_xml.BLOCK_SCHEMA`` blocks, each including the header row."""
        index = self._indexes[area.sheet_name]
        part = self.sheets[area.sheet_name]
        shared_strings = self._strings
        header = list(
            index.rows(self._zip.open(part), area.header_row, area.header_row)
        )
        sheet_stream = io.BufferedReader(self._zip.open(part), _CHUNK_BYTES)
        batches = batched(
            index.rows(sheet_stream, area.header_row + 1, area.last_row), rows_per_block
        )
        for batch in chain([next(batches, ())], batches):
            block = index.block([*header, *batch])
            strings = [
                [
                    (key, shared_strings[key])
                    for key in bucket
                    if key < len(shared_strings)
                ]
                for bucket in block["string_ids"]
            ]
            yield block | self._formats | {"strings": strings}

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._zip.read(part))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by relationship id."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        return {
            rel.get("Id"): (
                rel.get("Type").rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join("/", folder, rel.get("Target"))
                ).lstrip("/"),
            )
            for rel in (
                self._xml(rels_path) if rels_path in self._zip.namelist() else []
            )
        }

    def _index(self, sheet_name: str) -> SheetIndex:
        if sheet_name not in self._indexes:
            self._indexes[sheet_name] = SheetIndex(
                self._zip.open(self.sheets[sheet_name])
            )
        return self._indexes[sheet_name]

    def _tables_of(self, sheet_name: str) -> dict[str, CellRange]:
        rels = self._links(self.sheets[sheet_name]).items()
        return {
            rel_id: _parse_table_range(sheet_name, self._xml(part))
            for rel_id, (rel_type, part) in rels
            if rel_type == "table"
        }


def _parse_table_range(sheet_name: str, table: ElementTree.Element) -> CellRange:
    corners = re.findall(r"([A-Z]+)\$?(\d{1,7})", table.get("ref"))
    (left, top), (right, bottom) = corners[0], corners[-1]
    name = table.get("name") or table.get("displayName")
    return CellRange(
        sheet_name,
        name,
        int(top),
        int(bottom),
        _parse_column_number(left),
        _parse_column_number(right),
    )


def _reject_doctype(*_) -> None:
    raise ValueError("A sheet must not declare a document type")


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _get_relationship_id(attributes: dict[str, str]) -> str:
    return {_local_name(name): value for name, value in attributes.items()}["id"]


def _parse_column_number(letters: str) -> int:
    return min(
        reduce(lambda acc, letter: acc * 26 + ord(letter) % 32, letters, 0), MAX_COLUMN
    )


def extract_rich_text(element: ElementTree.Element) -> str:
    """Concatenate the text runs of a shared string, excluding phonetic runs."""
    namespace = element.tag.removesuffix("si")
    if len(element) == 1 and element[0].tag == f"{namespace}t":
        text = element[0].text or ""
    else:
        text = "".join(
            [
                run.findtext(f"{namespace}t", "")
                for run in (element, *element.findall(f"{namespace}r"))
            ]
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _detect_date_styles(styles: ElementTree.Element) -> list[bool]:
    """Return one flag per cell style indicating whether it formats numbers as dates."""
    custom_formats = {
        int(f.get("numFmtId")): f.get("formatCode")
        for f in styles.iterfind("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id in custom_formats:
            return bool(
                re.search(
                    "[dmyhs]",
                    _FORMAT_LITERALS.sub("", custom_formats[format_id]),
                    re.IGNORECASE,
                )
            )
        return format_id in _DATE_FORMAT_IDS

    return [
        is_date_format(int(style.get("numFmtId", 0)))
        for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
