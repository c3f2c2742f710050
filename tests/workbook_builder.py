"""Helpers for building small .xlsx workbooks and ZIP archives. All names in them are synthetic test data."""

import io
from dataclasses import dataclass, field
from datetime import date
from xml.sax.saxutils import escape
from zipfile import ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="yyyy/mm/dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


@dataclass
class Sheet:
    """A worksheet definition: cell values keyed by row number (starting at column A) and ranges keyed by table name."""

    name: str
    rows: dict[int, list]
    tables: dict[str, str] = field(default_factory=dict)


def build_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def build_workbook(
    *sheets: Sheet, replaced: dict[str, bytes | str] | None = None, flags: str = ""
) -> bytes:
    """Build an .xlsx workbook and return its bytes.

    Sheet part numbers and relationships are reversed so that readers must follow the declared order.
    """
    shared_strings, parts = {}, {}

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            value = RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        elif isinstance(value, bool):
            value = RawCell('t="b"', f"<v>{value:d}</v>")
        elif isinstance(value, date):
            value = RawCell('s="1"', f"<v>{(value - date(1899, 12, 30)).days}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{cell_ref}" {value.attributes}>{value.content}</c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(65 + i)}{row_no}", value)
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_relationships(relationships: dict[str, tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel[0]}" Target="{rel[1]}"/>'
            for rel_id, rel in relationships.items()
        )
        return f"<Relationships>{''.join(reversed(list(elements)))}</Relationships>"

    sheets_by_number = {len(sheets) - i: sheet for i, sheet in enumerate(sheets)}
    for sheet_no, sheet in sheets_by_number.items():
        tables = {
            f"t{sheet_no}_{i}": table for i, table in enumerate(sheet.tables.items())
        }
        for table_id, (name, cell_range) in tables.items():
            parts[f"xl/tables/{table_id}.xml"] = (
                f'<table xmlns="{SPREADSHEET_NS}" name="{name}" ref="{cell_range}"/>'
            )
        rows_xml = "".join(render_row(*item) for item in sorted(sheet.rows.items()))
        refs_xml = "".join(f'<tablePart r:id="{table_id}"/>' for table_id in tables)
        parts[f"xl/worksheets/sheet{sheet_no}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheetData>{rows_xml}</sheetData>'
            f"<rowBreaks/><tableParts>{refs_xml}</tableParts></worksheet>"
        )
        relationships = {
            table_id: ("table", f"../tables/{table_id}.xml") for table_id in tables
        }
        parts[f"xl/worksheets/_rels/sheet{sheet_no}.xml.rels"] = render_relationships(
            relationships
        )

    refs_xml = "".join(
        f'<sheet name="{sheet.name}" r:id="s{sheet_no}"/>'
        for sheet_no, sheet in sheets_by_number.items()
    )
    relationships = {
        f"s{sheet_no}": ("worksheet", f"worksheets/sheet{sheet_no}.xml")
        for sheet_no in sheets_by_number
    }
    relationships |= {
        "a": ("styles", "/xl/styles.xml"),
        "b": ("sharedStrings", "sharedStrings.xml"),
    }
    shared_strings_xml = "".join(
        f"<si><t>{escape(text)}</t></si>" for text in shared_strings
    )
    parts |= {
        "_rels/.rels": render_relationships(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{flags}<sheets>{refs_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(relationships),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    return build_zip(parts | (replaced or {}))
