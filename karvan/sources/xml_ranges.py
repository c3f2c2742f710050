"""Split a long list of XML elements into independently parseable documents, without parsing the input."""

import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Comments, CDATA sections and processing instructions, whose content could be mistaken for tags.
_NON_ELEMENT_MARKUP = re.compile(
    rb"(?s)<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|\?.*?(?:\?>|\Z))"
)
_TAG = re.compile(
    rb"""<(/?)([\w.:-]+)(?=[\s/>])(?:[^<>]*?\sr\s*=\s*["'](\d{1,9})["'])?[^<>]*>"""
)


class XmlRange(NamedTuple):
    """An XML document holding a slice of the list, with the numbers of the preceding item and of its own last item."""

    before: int
    last: int
    xml: bytes


def split_xml_list(
    xml: BinaryIO, container_tag: bytes, item_tag: bytes, range_bytes: int
) -> Iterator[XmlRange]:
    """Split ``container_tag`` between ``item_tag`` elements about every ``range_bytes``, buffering one range at a time.

    Every range repeats the XML before the first item, and the last range includes the XML after the container. An
    item's number is its ``r`` attribute, defaulting to the previous number plus one. A document without such a list
    is yielded as a single range.
    """
    buffer = xml.read(range_bytes)
    if not (
        open_tag := next(
            _iter_tags(masked := _mask_non_element_markup(buffer), container_tag), None
        )
    ) or open_tag[0].endswith(b"/>"):
        yield XmlRange(0, 2**31 - 1, buffer + xml.read())
        return
    header = buffer[: open_tag.end()]
    buffer = buffer[open_tag.end() :]
    prev_item_no = 0
    footer = b"".join(
        b"</%b>" % name for name in dict.fromkeys([open_tag[2], _TAG.search(masked)[2]])
    )

    while True:
        buffer += (
            chunk := xml.read(
                range_bytes - len(buffer) if len(buffer) < range_bytes else len(buffer)
            )
        )
        close_tag = next(
            _iter_tags(masked := _mask_non_element_markup(buffer), container_tag), None
        )
        item_nos = [prev_item_no]
        start_tags = _find_last_start_tags(
            masked[: close_tag and close_tag.start()], item_tag
        )
        for tag in start_tags:
            item_nos.append(int(tag[3] or item_nos[-1] + 1))
        if close_tag or not chunk:
            yield XmlRange(prev_item_no, item_nos[-1], header + buffer + xml.read())
            return
        if len(start_tags) > 1:
            split_offset = start_tags[-1].start()
            yield XmlRange(
                prev_item_no, item_nos[-2], header + buffer[:split_offset] + footer
            )
            buffer = buffer[split_offset:]
            prev_item_no = item_nos[-2]


def _mask_non_element_markup(xml: bytes) -> bytes:
    return (
        _NON_ELEMENT_MARKUP.sub(lambda match: b" " * len(match[0]), xml)
        if b"!" in xml or b"?" in xml
        else xml
    )


def _find_last_start_tags(xml: bytes, item_tag: bytes) -> list[re.Match]:
    """Find enough start tags to number the last two items.

    Return just those near the end if there are at least two and the first has an explicit number, otherwise all.
    """
    tags = [tag for tag in _iter_tags(xml, item_tag, len(xml) * 31 // 32) if not tag[1]]
    return (
        tags
        if len(tags) > 1 and tags[0][3]
        else [tag for tag in _iter_tags(xml, item_tag) if not tag[1]]
    )


def _iter_tags(xml: bytes, local_name: bytes, start: int = 0) -> Iterator[re.Match]:
    """Yield start and end tags named ``local_name``, with any namespace prefix. Searching by name skips other tags."""
    for match in re.compile(rb"%b(?<=[</:]%b)" % (local_name, local_name)).finditer(
        xml, start
    ):
        if (tag := _TAG.match(xml, xml.rfind(b"<", 0, match.start()))) and tag.end(
            2
        ) == match.end():
            yield tag
