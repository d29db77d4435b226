"""Helpers for building small xlsx files in tests."""

import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw cell XML: everything between the address attribute and the closing tag."""


def _relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], from_1904: bool = False
) -> bytes:
    """Build a workbook with shared strings and sheet files numbered in reverse order."""
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = {}

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        number = (
            (value - epoch) / timedelta(days=1)
            if isinstance(value, datetime)
            else value
        )
        return f'<c r="{address}"><v>{number}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        column_letters = [
            prefix + chr(65 + i) for prefix in ("", "A") for i in range(26)
        ]
        cells = (
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(column_letters, values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        parts = [
            f"xl/worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))
        ]
        for part, rows in zip(parts, sheets.values()):
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(rows, start=1)
            )
            archive.writestr(
                part,
                f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        strings_xml = "".join(
            f"<si><t>{escape(text, {chr(13): '&#13;'})}</t></si>"
            for text in shared_strings
        )
        sheets_xml = "".join(
            f'<sheet name={quoteattr(name)} r:id="r{n}"/>'
            for n, name in enumerate(sheets)
        )
        relationships = [("worksheet", f"/{part}") for part in parts] + [
            ("sharedStrings", "texts.xml")
        ]
        archive.writestr("xl/texts.xml", f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>")
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _relationships_xml(relationships)
        )
        archive.writestr(
            "_rels/.rels", _relationships_xml([("officeDocument", "xl/workbook.xml")])
        )
    return buffer.getvalue()
