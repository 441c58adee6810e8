"""Package worksheet rows rendered by Spark into an xlsx file. Runs on the executors."""

import re
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

SHEET_NAME = "sheet1"
MAX_SHEET_ROWS = 1_048_576
DATE_STYLE, TIME_STYLE = 1, 2
# Replaced with the row number, which is only known at write time. It cannot occur in escaped XML text.
ROW_NUMBER_PLACEHOLDER = "<>"

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMAS_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMAS_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMAS_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PART = "xl/worksheets/sheet1.xml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMAS_URL}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_SCHEMAS_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        f'<sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_SCHEMAS_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NAMESPACE}"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="3"><xf/><xf numFmtId="14" applyNumberFormat="1"/>'
        '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}
# Matches characters that are invalid in XML, and underscores that would be misread as the start of an _xHHHH_ escape.
_NEEDS_ESCAPE_PATTERN = re.compile(
    rb"[\x00-\x08\x0b\x0c\x0e-\x1f]|\xef\xbf[\xbe\xbf]|_(?=x[0-9A-Fa-f]{4}_)"
)


def write_workbook(stream: BinaryIO, row_chunks: Iterable[bytes]) -> None:
    """Write a single-sheet workbook from chunks of newline-delimited XML rows."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        for name, xml in _FIXED_PARTS.items():
            with package.open(name, "w") as part:
                part.write((_XML_DECLARATION + xml).encode())
        with package.open(_SHEET_PART, "w", force_zip64=True) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'.encode()
            )
            for rows in _fill_row_numbers(row_chunks):
                sheet.write(
                    _NEEDS_ESCAPE_PATTERN.sub(
                        lambda match: b"_x%04X_" % ord(match[0].decode()), rows
                    )
                )
            sheet.write(b"</sheetData></worksheet>")


def _fill_row_numbers(chunks: Iterable[bytes]) -> Iterator[bytes]:
    placeholder, row_count, partial_row = ROW_NUMBER_PLACEHOLDER.encode(), 0, b""
    for chunk in chunks:
        *rows, partial_row = (partial_row + chunk).split(b"\n")
        yield b"".join(
            [
                row.replace(placeholder, b"%d" % row_number)
                for row_number, row in enumerate(rows, row_count + 1)
            ]
        )
        row_count += len(rows)
