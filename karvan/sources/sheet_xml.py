"""Parse blocks of worksheet XML into rows of typed cells, entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schema of the blocks yielded by ``xlsx.Workbook.blocks``. A block includes only the shared strings that its rows
# reference, bucketed by id because Spark map lookups are linear scans.
BLOCK_SCHEMA = """struct<xml string, row_numbers array<int>, strings array<map<int, string>>,
    date_styles array<boolean>, day_offset int>"""

_CELL_XML_SCHEMA = "struct<_r string, _t string, _s string, v string, is struct<t string, r array<struct<t string>>>>"
_SHEET_XML_SCHEMA = f"row array<struct<c array<{_CELL_XML_SCHEMA}>>>"
_XML_OPTIONS = "map('ignoreSurroundingSpaces', 'false', 'ignoreNamespace', 'true', 'mode', 'FAILFAST')"

# Matches nearly all cells that spreadsheet applications write: address, style, type, formula, and value or plain text.
_SIMPLE_CELL_PATTERN = (
    '<c r="([A-Z]{1,3})[0-9]++"(?: s="([0-9]++)"| t="([A-Za-z]++)"){0,2}+(?:/>|>'
    '(?:<f(?: [A-Za-z0-9]++="[^"]*+"){0,9}+(?:/>|>[^<]*+</f>))?+'
    '(?:<v>([^<]*+)</v>|<is><t(?: xml:space="preserve")?+>([^<]*+)</t></is>)?+</c>)'
)
# These characters are illegal in XML, so they are safe to use as delimiters.
_FIELD_END, _CELL_START = "\x01", "\x02"
_XML_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "apos": r"\'", "amp": "&"}


def parse_block_rows(block_col: str) -> Column:
    """Parse a ``BLOCK_SCHEMA`` column into an array of structs with ``row_no``, ``column_nos`` and ``cells``.

    See ``functions.cells`` for the cell representation. Formula cells return their cached result.
    """
    return F.expr(
        f"""transform({_raw_rows_sql(f"{block_col}.xml")}, (line, place) -> struct(
            {block_col}.row_numbers[place] as row_no,
            {_column_numbers_sql("line")} as column_nos,
            transform(transform(line, c -> {_content(block_col)}), cell -> if(cell.text_value = '', null, cell)) as cells
        ))"""
    )


def cell_lookup_sql(row: str, column_no: str) -> str:
    """Build SQL that looks up a cell by column number in a ``parse_block_rows`` row. Empty cells are null."""
    return f"get({row}.cells, int(array_position({row}.column_nos, {column_no})) - 1)"


def _raw_rows_sql(xml: str) -> str:
    """Build SQL that parses a block into rows of raw cells, each an array of address, type, style, value and text.

    XML parsing costs more than all other cell processing combined, so simple cells take a regex fast path. The XML
    parser is the fallback for blocks with other markup, or with characters that it would decode or normalize.
    """
    fields = "".join(field + _FIELD_END for field in ("$1", "$3", "0$2", "$4", "$4$5"))
    delimited = (
        f"regexp_replace({xml}, '{_SIMPLE_CELL_PATTERN}', '{_CELL_START}{fields}')"
    )
    needs_parser = r"marked rlike '<(?!/?(?:row|sheetData)[ />])' or contains(marked, '&#') or contains(marked, '\r')"
    unescaped = "line"
    for entity, character in _XML_ENTITIES.items():
        unescaped = f"replace({unescaped}, '&{entity};', '{character}')"
    cells = _split_tail_sql(f"if(contains(line, '&'), {unescaped}, line)", _CELL_START)
    rows = _split_tail_sql("marked", "<row")
    regex_sql = (
        f"transform({rows}, line -> transform({cells}, c -> split(c, '{_FIELD_END}')))"
    )
    parser_sql = f"""transform(from_xml({xml}, '{_SHEET_XML_SCHEMA}', {_XML_OPTIONS}).row, line -> transform(line.c, c -> array(
        c._r, if(c._t = '', 'str', coalesce(c._t, '')), c._s, coalesce(c.v, ''),
        if(c.is is null, coalesce(c.v, ''), concat_ws('', c.is.t, c.is.r.t))
    )))"""
    return f"transform(array({delimited}), marked -> if({needs_parser}, {parser_sql}, {regex_sql}))[0]"


def _split_tail_sql(text: str, separator: str) -> str:
    """Build SQL that splits a string on a separator and drops the first element."""
    return f"filter(split({text}, '{separator}'), (part, part_no) -> part_no > 0)"


def _column_numbers_sql(cells: str) -> str:
    """Build SQL for each cell's column number, taken from its address (e.g. AB12) or else the previous column + 1."""

    def column_from_address(cell: str) -> str:
        first, second, third = (
            f"ascii(substr({cell}[0], {position}, 1))" for position in (1, 2, 3)
        )
        return f"""case
            when {second} < 65 then {first} % 32
            when {third} < 65 then {first} % 32 * 26 + {second} % 32
            else ({first} % 32 * 26 + {second} % 32) * 26 + {third} % 32
        end"""

    inferred = f"aggregate(slice({cells}, 1, n + 1), 0, (before, next) -> coalesce({column_from_address('next')}, before + 1))"
    return f"transform({cells}, (c, n) -> coalesce({column_from_address('c')}, {inferred}))"


def _content(block_col: str) -> str:
    """Build SQL that resolves the raw cell ``c`` to its kind and value."""

    def cell_struct(kind: str, text: str = "null", number: str = "null") -> str:
        return f"struct('{kind}' as kind, string({text}) as text_value, double({number}) as number_value)"

    cell_type, style, value, text = (f"c[{index}]" for index in range(1, 5))
    number, string_id, timestamp = (
        f"try_cast({value} as {dtype})" for dtype in ("double", "int", "timestamp_ntz")
    )
    shared_string = f"{block_col}.strings[pmod({string_id}, size({block_col}.strings))][{string_id}]"
    serial_date = (
        f"timestampdiff(MILLISECOND, timestamp_ntz'1899-12-30', {timestamp}) / 86400000"
    )
    return f"""case
        when {value} = '' then {cell_struct("text", text=f"if({cell_type} = 's', '', {text})")}
        when {cell_type} = 's' then {cell_struct("text", text=f"coalesce({shared_string}, '#VALUE!')")}
        when ({cell_type} = '' or {cell_type} = 'n') and abs({number}) < double('inf') then if(
            get({block_col}.date_styles, coalesce(try_cast({style} as int), 0)),
            {cell_struct("date", number=f"{number} + {block_col}.day_offset")},
            {cell_struct("number", number=number)})
        when {cell_type} = 'b' then {cell_struct("boolean", number=f"{value} in ('1', 'true')")}
        when {cell_type} = 'd' and {timestamp} is not null then {cell_struct("date", number=serial_date)}
        else {cell_struct("text", text=text)}
    end"""
