"""Synthetic .xlsx files, built from rows so that tests can check an exact round trip."""

import io
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from xml.sax.saxutils import escape, quoteattr

from aislecast.sources.workbooks import Sheet

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its type code and raw XML content."""

    kind: str
    xml: str


ERROR_CELL = RawCell("e", "<v>#N/A</v>")


def grid(
    sheet: Sheet, rows: list[dict], columns: Sequence[str] | None = None
) -> list[list]:
    """Build a cell grid with a title row, a header row and the data rows. None represents a blank cell."""
    columns = list(sheet.schema) if columns is None else columns
    return [
        ["Weekly return"],
        [name.upper() for name in columns],
        *[list(map(row.get, columns)) for row in rows],
    ]


def build_workbook_bytes(
    sheets: dict[str, list[list]],
    shared: bool = True,
    parts: dict[str, str] | None = None,
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build a workbook with shared or inline strings. ``parts`` overrides files in the archive."""
    shared_strings = [] if shared else None
    sheet_parts = {
        f"worksheets/sheet{n}.xml": _build_sheet_xml(rows, shared_strings)
        for n, rows in enumerate(sheets.values())
    }
    entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = [("worksheet", part) for part in sheet_parts] + [
        ("sharedStrings", "/xl/strings.xml")
    ]
    files = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELATIONSHIPS_NS}"><sheets>{entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{text}</si>" for text in shared_strings or ())}</sst>',
        **{f"xl/{part}": xml for part, xml in sheet_parts.items()},
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in (files | (parts or {})).items():
            archive.writestr(zipfile.ZipInfo(name), xml, compression)
    return buffer.getvalue()


def deliveries(contents: Sequence[bytes]) -> list[dict]:
    """Convert file contents to rows of the workbooks table, with ids starting at 1."""
    return [
        {
            "workbook_id": workbook_id,
            "file_name": f"return {workbook_id}.xlsx",
            "content": content,
        }
        for workbook_id, content in enumerate(contents, start=1)
    ]


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    entries = [
        f'<Relationship Id="id{n}" Type="{OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    ]
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(entries)}</Relationships>'


def _build_sheet_xml(rows: list[list], shared_strings: list[str] | None) -> str:
    row_elements = []
    for row_number, row in enumerate(rows, start=1):
        cells = {
            chr(ord("A") + index): _encode_cell(value, shared_strings)
            for index, value in enumerate(row)
            if value is not None
        }
        xml = "".join(
            f'<c r="{column}{row_number}" t="{cell.kind}">{cell.xml}</c>'
            for column, cell in cells.items()
        )
        row_elements.append(f'<row r="{row_number}">{xml}</row>' if cells else "")
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def _encode_cell(value, shared_strings: list[str] | None) -> RawCell:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, date):
        value = (value - date(1899, 12, 30)).days
    if not isinstance(value, str):
        return RawCell("n", f"<v>{value!r}</v>")
    text = f'<t xml:space="preserve">{escape(value)}</t>'
    if shared_strings is None:
        return RawCell("inlineStr", f"<is>{text}</is>")
    shared_strings.append(text)
    return RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
