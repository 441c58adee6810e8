"""Tests for the provider onboarding jobs, with reference implementations that read one file at a time."""

import csv
import gzip
import io
import math
import tarfile

import pytest
from pyarrow import parquet

from feedwright.definitions.datasets import FileFormat
from feedwright.sources.headers import find_header_problems
from tests import brute_force
from tests.built_tables import make_archive
from tests.support import to_multiset, dataset, frame


def read_headers(content, definition):
    file_type = definition["file_type"]
    line_no = definition["skip_rows"]
    if file_type == "parquet":
        return {"": parquet.read_schema(io.BytesIO(content)).names}
    if file_type == "xlsx":
        return {"": brute_force.parse_first_sheet(content).get(line_no, [])}
    payloads = {
        "": (
            gzip.decompress(content)
            if file_type == "csv_gz" or content[:2] == b"\x1f\x8b"
            else content
        )
    }
    if file_type == "tar":
        if len(payloads[""]) % 512 or not payloads[""].endswith(bytes(512)):
            raise EOFError
        archive = tarfile.open(fileobj=io.BytesIO(payloads[""]))
        members = (
            member
            for member in archive
            if member.name.split("/")[-1].startswith(definition["member_prefix"])
        )
        payloads = {
            member.name: archive.extractfile(member).read()
            for member in members
            if member.name.endswith(".csv")
        }
    lines = {
        name: data.decode("utf-8-sig").split("\n")[line_no - 1 : line_no]
        for name, data in payloads.items()
    }
    return {
        name: next(csv.reader(line, delimiter=definition["field_sep"]), [])
        for name, line in lines.items()
    }


def normal(names):
    names = list(names)
    while names and not names[-1]:
        names.pop()
    return [(name or "").strip(" ").lower().replace(" ", "_") for name in names]


def expected_schema_drift(content, definition):
    declared = [column["col_name"] for column in definition["column_defs"]]
    match_by_name = definition["file_type"] == "parquet"
    try:
        headers = read_headers(content, definition)
    except Exception:
        headers = None
    if not headers:
        yield "", (
            "unreadable" if headers is None else "no_member"
        ), None, None, None, None
    for member, header in (
        (member, normal(names)) for member, names in (headers or {}).items()
    ):
        same_names = sorted(header) == sorted(declared)
        if header != declared and not (same_names and match_by_name):
            position = next(
                end for end in range(1, 99) if header[:end] != declared[:end]
            )
            missing = [name for name in declared if name not in header]
            extra = [n for n in header if n not in declared]
            problem = "reordered" if same_names else "different"
            yield member, problem, header, missing, extra, (
                None if match_by_name else position
            )


def test_archive_truncated_between_members_is_unreadable(spark):
    # The truncated archive is synthetic test data.
    archive = make_archive({"a.csv": b"id,value\n", "b.csv": b"id,value\n"})
    rows = [("whole", archive, len(archive)), ("cut", archive[:1024], 1024)]
    files_df = frame(spark, "file_name string, source binary, size_bytes bigint", rows)
    problems_df = find_header_problems(files_df, dataset(file_format=FileFormat("tar")))
    assert to_multiset(problems_df, "file_name", "problem") == to_multiset(
        [("cut", "unreadable")]
    )


def parse_rows_as_dicts(content, definition):
    names = normal(read_headers(content, definition)[""])
    if definition["file_type"] == "parquet":
        return parquet.read_table(io.BytesIO(content)).rename_columns(names).to_pylist()
    columns = [{"col_name": name} for name in names]
    return [
        dict(zip(names, row))
        for row in brute_force.parse_file(
            content, definition | {"column_defs": columns}
        )
    ]


def to_typed_values(values, is_text):
    non_null = [
        value
        for value in values
        if str(value) not in ("", "None", "nan", "NaN", "nat", "NaT")
    ]
    for dtype in ("int", "float", "bool") if is_text else ():
        if None not in (
            converted := [
                brute_force.convert_value({"col_name": "", "data_type": dtype}, v)
                for v in non_null
            ]
        ):
            return converted
    return non_null
