"""Read cells from the first sheet of an XLSX workbook on the executors."""

import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


def iter_sheet_rows(
    stream: BinaryIO, num_columns: int, skip_rows: int
) -> Iterator[tuple]:
    """Yield the row number and the raw text of the first ``num_columns`` cells for each row that has cells."""
    with zipfile.ZipFile(stream) as package:
        namespace, sheet_part, strings_part = _find_parts(package)
        shared_strings = [
            _extract_string_text(item, namespace)
            for item in _iter_elements(package, strings_part, f"{namespace}si")
        ]
        row_number = 0
        for row in _iter_elements(package, sheet_part, f"{namespace}row"):
            row_number = int(row.get("r", row_number + 1))
            cells = row.findall(f"{namespace}c")
            if row_number <= skip_rows or not cells:
                continue
            values, index = [None] * num_columns, -1
            for cell in cells:
                index = (
                    _column_index(address) if (address := cell.get("r")) else index + 1
                )
                if index < num_columns:
                    values[index] = (
                        _read_cell_text(cell, shared_strings, namespace) or None
                    )
            yield row_number, *values


def _find_parts(package: zipfile.ZipFile) -> tuple[str, str, str | None]:
    """Return the XML namespace and the part paths of the first sheet and the shared strings table."""
    workbook = ElementTree.fromstring(package.read("xl/workbook.xml"))
    first_sheet = workbook.find("{*}sheets/{*}sheet")
    sheet_id = next(
        value for name, value in first_sheet.items() if name.endswith("}id")
    )
    parts = {}
    for relationship in ElementTree.fromstring(
        package.read("xl/_rels/workbook.xml.rels")
    ):
        name = (
            "strings"
            if relationship.get("Type").endswith("/sharedStrings")
            else relationship.get("Id")
        )
        parts[name] = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
    return workbook.tag.removesuffix("workbook"), parts[sheet_id], parts.get("strings")


def _iter_elements(
    package: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag`` to avoid loading a large sheet into memory."""
    if part is not None:
        with package.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag == tag:
                    yield element
                    element.clear()


def _read_cell_text(
    cell: ElementTree.Element, shared_strings: list[str], namespace: str
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        item = cell.find(f"{namespace}is")
        return None if item is None else _extract_string_text(item, namespace)
    raw_value = cell.findtext(f"{namespace}v")
    return (
        shared_strings[int(raw_value)] if cell_type == "s" and raw_value else raw_value
    )


def _extract_string_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a plain or rich text item, excluding phonetic guides."""
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
