"""Extract raw cell text from an .xlsx file. Runs on executors; type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.parsers import expat

# A row number and the row's non-blank cells, keyed by column number. Error cells are None.
SheetRow = tuple[int, dict[int, str | None]]

# Numbers in scientific notation are expanded to plain decimals, so they are not mistaken for text such as a code.
SCIENTIFIC_NOTATION = re.compile(r"-?[0-9]+(?:\.[0-9]*)?[eE][-+]?[0-9]{1,3}")

# Characters that XML cannot represent are escaped like _x000D_; a literal underscore before an x becomes _x005F_.
ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Workbook:
    """An .xlsx reader that checks the whole workbook for corruption up front, so its rows can be streamed safely."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        (workbook_part,) = [
            part
            for rel_type, part in self._related("").values()
            if rel_type == "officeDocument"
        ]
        relationships = self._related(workbook_part)
        self._shared = [
            _extract_text(item)
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
            for item in self._elements(part, "}si")
        ]
        self.sheets = {}
        for sheet in self._elements(workbook_part, "}sheet"):
            (part,) = [
                relationships[value][1]
                for name, value in sheet.items()
                if name.endswith("}id")
            ]
            with self._archive.open(part) as stream:
                expat.ParserCreate(namespace_separator="}").ParseFile(stream)
            self.sheets[sheet.get("name")] = part

    @classmethod
    def open(cls, content: bytes) -> "Workbook | None":
        """Open a workbook from bytes, or return None if the content is invalid or truncated."""
        try:
            return cls(content)
        except MemoryError:
            raise
        except Exception:
            # Each codec and parser raises its own exception types, and only malformed input can fail here.
            return None

    def rows(self, sheet: str) -> Iterator[SheetRow]:
        """Yield the sheet's non-blank rows. A row or cell without a reference follows the previous one."""
        row_number = 0
        for row in self._elements(self.sheets[sheet], "}row"):
            row_number = _parse_index(row.get("r", "")) or row_number + 1
            cells, column = {}, 0
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                for value in cell:
                    if value.tag.endswith("}v") and (
                        value.text or cell.get("t") == "str"
                    ):
                        cells[column] = self._stored_value(
                            value.text or "", cell.get("t", "n")
                        )
                    elif value.tag.endswith("}is"):
                        cells[column] = _extract_text(value)
            if cells:
                yield row_number, cells

    def _stored_value(self, raw_value: str, kind: str) -> str | None:
        match kind:
            case "n":
                return (
                    format(Decimal(raw_value), "f")
                    if SCIENTIFIC_NOTATION.fullmatch(raw_value)
                    else raw_value
                )
            case "s" if (index := _parse_index(raw_value)) is not None and index < len(
                self._shared
            ):
                return self._shared[index]
            case "str":
                return _unescape(raw_value)
            case "d":
                return raw_value.partition("T")[0]
            case "b":
                return "TRUE" if raw_value == "1" else "FALSE"
        return None

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag):
                    yield element
                    element.clear()

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path in the archive."""
        directory, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._elements(
                posixpath.join(directory, "_rels", f"{name}.rels"), "}Relationship"
            )
        }


def _parse_index(text: str) -> int | None:
    """Parse a row number or shared string index of up to nine digits (so it fits 32 bits), or return None."""
    return int(text) if text.isdecimal() and len(text) <= 9 else None


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic hints."""
    return _unescape(
        "".join(
            run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
    )


def _unescape(text: str) -> str:
    return ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
