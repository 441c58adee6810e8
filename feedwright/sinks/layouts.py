"""Export file layouts: delimited text, control files and workbooks.

Every layout consists of a header, one record per row and a trailer, all rendered by Spark expressions. Options
may be columns, so a single job can write thousands of files with per-file settings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date
from itertools import count, product
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from feedwright.functions.columns import switch_case, column
from feedwright.functions.times import seconds_between
from feedwright.functions.values import format_value
from feedwright.sinks.workbooks import DATE_STYLE, ROW_NUMBER_PLACEHOLDER, TIME_STYLE

CRLF, LF = "\r\n", "\n"

# Formats for the record count line of a delimited file and for the header and trailer of a control file.
COUNT_LABEL = "Records|"
CONTROL_HEADER = "H{:%Y%m%d}22"
CONTROL_TRAILER_MARK = "F"
CONTROL_COUNT_DIGITS = 9
CONTROL_TOTAL_WIDTH = 15
CONTROL_FIELD_SEP = "|"


@dataclass(frozen=True)
class Layout:
    """The column expressions that render a file.

    ``record`` is evaluated per row and includes the line ending. The other fields are evaluated per file and may
    reference ``row_count`` and ``total``. ``lead_bytes`` is the number of bytes to strip from the start of a file's
    first record, for records that begin with a separator.
    """

    head: Column
    record: Column
    tail: Column = field(default_factory=lambda: F.lit(""))
    lead_bytes: Column = field(default_factory=lambda: F.lit(0))
    is_workbook: Column = field(default_factory=lambda: F.lit(False))

    def with_record(self, record: Column) -> "Layout":
        """Return a copy of this layout that uses a pre-rendered record column."""
        return replace(self, record=record)


def csv_layout(
    schema: StructType,
    *,
    sep: Column | str = ",",
    line_end: Column | str = CRLF,
    header: Column | bool = True,
    counted: Column | bool = False,
) -> Layout:
    """Build a delimited text layout with minimal quoting and nulls as empty fields.

    With ``counted``, the file starts with a record count line.
    """
    sep, line_end = F.lit(sep), F.lit(line_end)
    header_fields = [
        _quote_csv_field(F.lit(name.replace('"', "")), sep) for name in schema.names
    ]
    count_line = F.concat(
        F.lit(COUNT_LABEL), F.col("row_count").cast("string"), F.lit(LF)
    )
    head = F.concat_ws(
        "",
        F.when(F.lit(counted), count_line),
        F.when(F.lit(header), F.concat(_concat_fields(header_fields, sep), line_end)),
    )
    record = _concat_fields(
        [_quote_csv_field(text, sep) for text in _columns_as_text(schema)], sep
    )
    if len(schema) == 1:
        # Readers skip blank lines, so a single empty field must be quoted.
        record = F.when(record == "", '""').otherwise(record)
    return Layout(head, F.concat(record, line_end))


def control_layout(
    schema: StructType,
    run_date: date,
    *,
    line_end: Column | str = CRLF,
    single_row: Column | bool = False,
    sep: Column | str = ",",
) -> Layout:
    """Build a control file layout: a dated header, the records, and a trailer with the record count and signed total.

    With ``single_row``, the records follow the header on the same line, as fields separated by ``sep``.
    """
    line_end = F.lit(line_end)
    single_row = F.lit(single_row)
    sep = F.lit(sep)
    record = _concat_fields(_columns_as_text(schema), F.lit(CONTROL_FIELD_SEP))
    total = F.col("total")
    trailer = F.concat(
        F.lit(CONTROL_TRAILER_MARK),
        _zero_pad(F.col("row_count"), CONTROL_COUNT_DIGITS),
        F.when(total < 0, "-").otherwise("+"),
        _zero_pad(F.abs(total), CONTROL_TOTAL_WIDTH - 1),
        F.lit(LF),
    )
    return Layout(
        head=F.concat_ws(
            "", F.lit(CONTROL_HEADER.format(run_date)), F.when(~single_row, line_end)
        ),
        record=F.when(
            single_row, F.concat(sep, _quote_csv_field(record, sep))
        ).otherwise(F.concat(record, line_end)),
        tail=F.concat_ws("", F.when(single_row, line_end), trailer),
        lead_bytes=F.when(single_row, F.octet_length(sep)).otherwise(0),
    )


def workbook_layout(schema: StructType) -> Layout:
    """Build a layout of worksheet XML rows with a header row. Numbers, booleans and dates become typed cells."""
    header_cells = [(F.lit(name), StringType()) for name in schema.names]
    data_cells = [(column(field.name), field.dataType) for field in schema]
    return Layout(
        head=_sheet_row(header_cells),
        record=_sheet_row(data_cells),
        is_workbook=F.lit(True),
    )


def layout_by_name(name: Column, layouts: Mapping[str, Layout]) -> Layout:
    """Select each file's layout from ``layouts`` by the value of the ``name`` column."""
    field_exprs = (
        switch_case(
            name,
            {
                key: getattr(layout, layout_field.name)
                for key, layout in layouts.items()
            },
            "file format",
        )
        for layout_field in fields(Layout)
    )
    return Layout(*field_exprs)


def _columns_as_text(schema: StructType) -> list[Column]:
    return [
        F.coalesce(format_value(column(field.name), field.dataType), F.lit(""))
        for field in schema
    ]


def _concat_fields(values: Sequence[Column], sep: Column) -> Column:
    return F.concat(values[0], *(part for value in values[1:] for part in (sep, value)))


def _quote_csv_field(text: Column, sep: Column) -> Column:
    quote = F.lit('"')
    needs_quotes = (
        text.contains(sep)
        | text.contains(quote)
        | text.contains("\r")
        | text.contains("\n")
    )
    return F.when(
        needs_quotes, F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    ).otherwise(text)


def _zero_pad(value: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike plain ``lpad``, this never truncates longer values."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def _sheet_row(typed_values: Sequence[tuple[Column, DataType]]) -> Column:
    column_letters = (
        "".join(chars)
        for length in count(1)
        for chars in product(ascii_uppercase, repeat=length)
    )
    cells = (
        F.concat(
            F.lit(f'<c r="{letter}{ROW_NUMBER_PLACEHOLDER}"'),
            F.coalesce(_cell_content(*typed_value), F.lit("/>")),
        )
        for typed_value, letter in zip(typed_values, column_letters)
    )
    return F.concat(
        F.lit(f'<row r="{ROW_NUMBER_PLACEHOLDER}">'), *cells, F.lit(f"</row>{LF}")
    )


def _cell_content(value: Column, data_type: DataType) -> Column:
    """Return the XML that follows the cell reference attribute, or null for a blank cell."""

    def render_value_cell(attributes: str, number: Column) -> Column:
        return F.concat(
            F.lit(f"{attributes}><v>"), number.cast("string"), F.lit("</v></c>")
        )

    if isinstance(data_type, BooleanType):
        return render_value_cell(' t="b"', value.cast("int"))
    if isinstance(data_type, (DateType, TimestampNTZType)):
        seconds = seconds_between(
            F.expr("TIMESTAMP_NTZ '1899-12-30'"), value.cast("timestamp_ntz")
        )
        style = DATE_STYLE if isinstance(data_type, DateType) else TIME_STYLE
        return render_value_cell(f' s="{style}"', seconds.cast("double") / 86_400)
    text = format_value(value, data_type)
    string_cell = F.concat(
        F.lit(' t="inlineStr"><is><t xml:space="preserve">'),
        _escape_xml(text),
        F.lit("</t></is></c>"),
    )
    if isinstance(data_type, NumericType):
        return F.when(text.endswith("Infinity"), string_cell).otherwise(
            render_value_cell("", text)
        )
    return F.when(text != "", string_cell)


def _escape_xml(text: Column) -> Column:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
        ("\n", "&#10;"),
    ):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
