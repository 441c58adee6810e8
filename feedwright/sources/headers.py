"""Read column headers from source files and validate them against the declared columns."""

import re
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Dataset, FileFormat, normal_name
from feedwright.sources.readers import distribute_files
from feedwright.sources.records import skip_lines, iter_archive_members, read_to_end
from feedwright.sources.workbooks import iter_sheet_rows
from feedwright.storage.files import open_source
from feedwright.storage.tasks import per_file_udf

_HEADERS_TYPE = pa.list_(
    pa.struct(
        {
            "member_name": pa.string(),
            "header": pa.list_(pa.string()),
            "fault": pa.string(),
        }
    )
)
_MAX_SHEET_COLUMNS = 16_384


def read_headers(
    files_df: DataFrame, file_format: FileFormat, file_column: str = "file_name"
) -> DataFrame:
    """Return ``file_column``, ``member_name`` and the normalized ``header`` for each file or archive member.

    ``files_df`` has the same schema as for ``read_files``; empty files are skipped. The header is the last skipped line
    or row. If it cannot be read, ``fault`` is set to ``unreadable`` or ``no_member`` instead of failing the job.
    """
    headers = per_file_udf(partial(_inspect_headers, file_format), _HEADERS_TYPE)(
        "source"
    )
    return (
        distribute_files(files_df, file_column)
        .withColumn("headers", headers)
        .select(file_column, F.inline("headers"))
    )


def find_header_problems(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per faulty file and per ``reordered`` or ``different`` header, with details of the mismatch.

    Parquet columns are matched by name, so their order is ignored and no wrong position is reported.
    """
    header = F.col("header")
    expected_header = F.lit(list(map(normal_name, dataset.column_names)))
    match_by_position = dataset.file_format.file_type != "parquet"
    problem = (
        F.when(header.isNull(), F.col("fault"))
        .when(F.sort_array(header) != F.sort_array(expected_header), "different")
        .when((header != expected_header) & match_by_position, "reordered")
    )
    position_matches = F.zip_with(
        header, expected_header, lambda actual, expected: actual.eqNullSafe(expected)
    )
    problems_df = read_headers(files_df, dataset.file_format).select(
        "file_name",
        "member_name",
        problem.alias("problem"),
        header,
        F.array_except(expected_header, header).alias("missing_columns"),
        F.filter(header, lambda name: ~F.array_contains(expected_header, name)).alias(
            "extra_columns"
        ),
        F.when(F.lit(match_by_position), F.array_position(position_matches, False))
        .cast("int")
        .alias("first_wrong_position"),
    )
    return problems_df.where(F.col("problem").isNotNull())


def _inspect_headers(file_format: FileFormat, source: str | bytes) -> list[dict]:
    with open_source(source) as stream:
        try:
            raw_headers = _extract_headers(stream, file_format)
        except MemoryError:
            raise
        # Catch broadly because each decoder raises its own exception types for corrupt input.
        except Exception:
            return [{"member_name": "", "fault": "unreadable"}]
    headers = [
        {"member_name": member_name, "header": _normalize_names(names)}
        for member_name, names in raw_headers
    ]
    return headers or [{"member_name": "", "fault": "no_member"}]


def _extract_headers(
    stream: BinaryIO, file_format: FileFormat
) -> list[tuple[str, list[str | None]]]:
    header_line_no = file_format.skip_rows
    if file_format.file_type == "parquet":
        return [("", parquet.read_schema(stream).names)]
    if file_format.file_type == "xlsx":
        row_no, *cells = next(
            iter(iter_sheet_rows(stream, _MAX_SHEET_COLUMNS, header_line_no - 1)),
            [None],
        )
        return [("", cells if row_no == header_line_no else [])]
    headers = []
    for member_name, member in iter_archive_members(stream, file_format):
        line = (
            next(skip_lines(member, header_line_no - 1), b"") if header_line_no else b""
        )
        text = line.removesuffix(b"\n").removesuffix(b"\r").decode(errors="replace")
        headers.append((member_name, _split_fields(text, file_format)))
        if file_format.file_type == "csv_gz":
            read_to_end(member)
    return headers


def _split_fields(line: str, file_format: FileFormat) -> list[str]:
    sep, quote, escape = map(
        re.escape,
        (file_format.field_sep, file_format.quote_char, file_format.escape_char),
    )
    field_pattern = rf"(?:{quote}((?:{escape}{quote}|[^{quote}])*+){quote})?(.*?){sep}"
    escaped_quote = file_format.escape_char + file_format.quote_char
    matches = re.findall(field_pattern, line + file_format.field_sep)
    return [
        quoted.replace(escaped_quote, file_format.quote_char) + unquoted
        for quoted, unquoted in matches
    ]


def _normalize_names(names: list[str | None]) -> list[str]:
    while names and not names[-1]:
        names.pop()
    return [normal_name(name or "") for name in names]
