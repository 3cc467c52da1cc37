"""Parse the first sheet of an ``.xlsx`` file."""

import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

Cells = dict[int, float | str]

# Exceptions raised by the ZIP and XML readers for truncated, encrypted or non-XLSX files.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# XLSX worksheet size limits.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_SUPPORTED_COMPRESSIONS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
# XLSX escapes for characters not allowed in XML. Excludes surrogates, which are not characters.
_ESCAPED_CHARACTER_PATTERN = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def read_first_sheet(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield the non-empty rows of the first sheet in tab order. Rows and columns are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        if any(
            entry.compress_type not in _SUPPORTED_COMPRESSIONS
            for entry in package.infolist()
        ):
            raise ValueError("A workbook's parts are either stored or deflated")
        workbook_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook_part)
        first_sheet = ElementTree.fromstring(package.read(workbook_part)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_rich_text(item)
                for item in _iter_elements(package, parts["sharedStrings"], "si")
            ]
        row_no, seen_rows = 0, set()
        for row in _iter_elements(package, parts[rel_id], "row"):
            row_no = int(row.get("r", row_no + 1))
            if cells := _parse_row_cells(row, shared_strings):
                if not 1 <= row_no <= MAX_ROWS or max(cells) > MAX_COLUMNS:
                    raise ValueError(f"Row {row_no} lies outside the sheet")
                if row_no in seen_rows:
                    raise ValueError(f"Row {row_no} occurs twice")
                seen_rows.add(row_no)
                yield row_no, cells


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts that ``part`` references, keyed by both relationship ID and type."""
    part_dir, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(part_dir, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(part_dir, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_row_cells(row: Element, shared_strings: list[str]) -> Cells:
    cells, column_no, prefix = {}, 0, _namespace(row)
    for cell in row.findall(f"{prefix}c"):
        column_no = (
            _parse_column_number(cell.get("r", "").rstrip(string.digits))
            or column_no + 1
        )
        if (value := _parse_cell_value(cell, prefix, shared_strings)) != "":
            cells[column_no] = value
    return cells


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number


def _parse_cell_value(
    cell: Element, prefix: str, shared_strings: list[str]
) -> float | str:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{prefix}v", "")
    if cell_type == "inlineStr":
        return "".join(map(_extract_rich_text, cell.findall(f"{prefix}is")))
    if raw_value == "":
        return ""
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return _unescape(raw_value)


def _extract_rich_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    prefix = _namespace(item)
    runs = [item, *item.findall(f"{prefix}r")]
    return _unescape("".join([run.findtext(f"{prefix}t", "") for run in runs]))


def _namespace(element: Element) -> str:
    """Return the tag's ``{namespace}``, which differs between Strict and Transitional OOXML."""
    return element.tag[: element.tag.rfind("}") + 1]


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
