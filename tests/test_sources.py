"""Tests for listing drop zones and reading each supported file format. All corrupt files are synthetic."""

import csv
import gzip
import io
import os
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.definitions.datasets import Field, FileFormat
from feedwright.sources.drops import FolderDropZone, TableDropZone, list_files
from feedwright.sources.readers import read_files
from tests.built_tables import make_archive, make_parquet_file, make_zip
from tests.support import to_multiset, dataset, frame

FIELDS = [Field("a"), Field("b c.d")]


def read(spark, file_format, *contents):
    rows = [
        (f"file{i:03d}", content, len(content)) for i, content in enumerate(contents)
    ]
    files_df = frame(spark, "file_name string, source binary, size_bytes bigint", rows)
    parsed_df = read_files(files_df, file_format, FIELDS)
    return [row[2:] for row in parsed_df.orderBy("file_name", "row_no").collect()]


def test_delimited_text_edge_cases(spark):
    content = '\ufeffA "title\n\nx;y\r\n1;"two\r\n\nlines; ""quoted"""\r\n\r\n short \n5"; é;surplus\n;\n#;\\N'.encode()
    expected = [
        ("1", 'two\r\n\nlines; "quoted"'),
        (" short ", None),
        ('5"', " é"),
        (None, None),
        ("#", "\\N"),
    ]
    assert (
        read(
            spark, FileFormat(field_sep=";", skip_rows=3), content, b"", b"only a title"
        )
        == expected
    )
    assert (
        read(spark, FileFormat("csv_gz", ";", skip_rows=3), gzip.compress(content))
        == expected
    )
    assert read(spark, FileFormat(skip_rows=0), '\ufeff"a,",b'.encode()) == [
        ("a,", "b")
    ]


def test_custom_quote_and_escape_characters(spark):
    content = b"h\n'it\\'s||\n'||C:\\temp\n'a\\\\b'||'\\x'\n"
    actual = read(
        spark, FileFormat(field_sep="||", quote_char="'", escape_char="\\"), content
    )
    assert actual == [("it's||\n", "C:\\temp"), ("a\\\\b", "\\x")]


TEXT_STRATEGY = st.text('ab ,"\r\n\\é', max_size=6)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=100, max_size=200))
def test_csv_writer_round_trip(spark, rows):
    csv.writer(buffer := io.StringIO()).writerows(rows)
    assert read(spark, FileFormat(skip_rows=0), buffer.getvalue().encode()) == [
        (a or None, b or None) for a, b in rows
    ]


@pytest.mark.parametrize("piece_bytes", [37, 500, 1 << 20])
def test_non_multiline_row_numbers_are_independent_of_split_size(
    spark, configure, tmp_path, piece_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(piece_bytes)})
    rows = [(i + 1, str(i), "x" * (i % 40) or None) for i in range(60)]
    content = (
        "a long title " * 4
        + "\n\nheader\n"
        + "".join(f"{a},{b or ''}\r\n\n" for _, a, b in rows)
    )
    names = ["_hidden.csv", "a b+c%20[1]{x}.csv"]
    for name in names:
        (tmp_path / name).write_bytes(content.encode())
    files = [(name, str(tmp_path / name), len(content)) for name in names]
    files = frame(spark, "file_name string, source string, size_bytes bigint", files)
    parsed_df = read_files(files, FileFormat(skip_rows=3, multiline=False), FIELDS)
    assert to_multiset(parsed_df) == to_multiset(
        (name, *row) for name in names for row in rows
    )
    assert parsed_df.rdd.getNumPartitions() >= len(content) // piece_bytes


def test_reads_all_matching_archive_members(spark):
    members = {"rows_1.csv": b"h\n1,a", "deep/rows_2.csv": b"h\n2,b"}
    members |= {"rows_3/x.csv": b"h\n3", "rows_4.csv.bak": b"h\n4"}
    actual = read(
        spark,
        FileFormat("tar", member_prefix="rows_"),
        make_archive(members),
        make_archive(members, "w:gz"),
    )
    assert actual == [("1", "a"), ("2", "b")] * 2


@pytest.mark.parametrize(
    ("file_format", "content", "message"),
    [
        (
            FileFormat("tar", member_prefix="rows_"),
            make_archive({"other.csv": b"h\n1"}),
            "no member named rows_",
        ),
        (FileFormat("csv_gz"), b"not gzip", "Not a gzipped file"),
        (FileFormat(), b'h\n1,"never closed\n2,b\n', "ends inside a quoted field"),
        (FileFormat(multiline=False), b'h\n1,"a\nb"\n', "not multiline"),
        (FileFormat(), b"h\n\xff\xfe\n", "UTF8"),
        (FileFormat("xlsx"), b"not a workbook", "not a zip file"),
        (FileFormat("parquet"), b"not parquet at all", "magic bytes"),
    ],
    ids=["tar", "gzip", "quote", "line break", "encoding", "workbook", "parquet"],
)
def test_read_error_includes_file_name(spark, file_format, content, message):
    with pytest.raises(Exception, match=f"Cannot read file000: .*{message}"):
        read(spark, file_format, content)


def test_parquet_columns_resolve_by_name_and_keep_their_types(spark):
    first_file = make_parquet_file(
        {"extra": [True], "b c.d": [1.5], "a": pa.array([1], pa.int32())}
    )
    second_file = make_parquet_file(
        {"a": range(2, 300), "b c.d": [None] * 298}, row_group_size=10
    )
    actual = read(spark, FileFormat("parquet"), first_file, second_file)
    assert actual == [(1, 1.5, True), *((value, None, None) for value in range(2, 300))]


def test_parquet_non_spark_types_and_case_insensitive_column_names(spark):
    content = make_parquet_file(
        {
            "A": pa.array([2**32 - 1], pa.uint32()),
            "B C.D": pa.array([1999], pa.timestamp("ns")),
        }
    )
    assert read(spark, FileFormat("parquet"), content) == [
        (2**32 - 1, datetime(1970, 1, 1, microsecond=1))
    ]
    with pytest.raises(ValueError, match="reserved column names"):
        read(spark, FileFormat("parquet"), make_parquet_file({"Updated_By": [1]}))


def test_xlsx_cell_representations(spark):
    namespaces = (
        'xmlns="http://purl.oclc.org/ooxml/spreadsheetml/main" xmlns:r="urn:relations"'
    )
    parts = {
        "xl/workbook.xml": f'<workbook {namespaces}><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="a" Type="x/worksheet" Target="one.xml"/>
            <Relationship Id="b" Type="x/worksheet" Target="/xl/two.xml"/>
            <Relationship Id="c" Type="x/sharedStrings" Target="words.xml"/></Relationships>""",
        "xl/words.xml": f"<sst {namespaces}><si><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>no</t></rPh></si></sst>",
        "xl/two.xml": f"""<worksheet {namespaces}><sheetData>
            <row r="1"><c><v>header</v></c></row><row r="3"/>
            <row><c t="s"><v>0</v></c><c t="b"><v>1</v></c></row>
            <row r="9"><c r="B9" t="inlineStr"><is><t> x </t></is></c><c r="AA9"><v>7</v></c></row>
            <row r="10"><c r="A10"/></row></sheetData></worksheet>""",
    }
    assert read(spark, FileFormat("xlsx"), make_zip(parts)) == [
        ("rich\r", "1"),
        (None, " x "),
        (None, None),
    ]


TEN, ELEVEN, TWELVE = (datetime(2024, 1, 1, hour) for hour in (10, 11, 12))
LANDING_FILES = {
    "in/_items 1.csv": TEN,
    "in/old_items%2.csv": ELEVEN,
    "in/other.csv": ELEVEN,
    "in/a/b/items3.csv": ELEVEN,
    "in/items4.csv": TWELVE,
    "in_test/items5.csv": ELEVEN,
}


@pytest.fixture(params=["folders", "table"])
def drop(request, spark, tmp_path):
    if request.param == "table":
        rows = [
            (path, modified_at, 0)
            for path, modified_at in {
                **LANDING_FILES,
                "in/": TEN,
                "in/a/": ELEVEN,
            }.items()
        ]
        return TableDropZone(
            frame(
                spark,
                "file_path string, modified_at timestamp_ntz, size_bytes bigint",
                rows,
            )
        )
    for path, modified_at in LANDING_FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
        os.utime(tmp_path / path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    return FolderDropZone(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({"file_prefix": "items"}, ["_items 1.csv", "old_items%2.csv", "items4.csv"]),
        (
            {"file_prefix": "items", "date_start": ELEVEN},
            ["old_items%2.csv", "items4.csv"],
        ),
        ({"source_kind": "S3"}, ["old_items%2.csv", "other.csv", "a/b/items3.csv"]),
        ({"source_kind": "S3", "source_path": "in/other.csv"}, ["other.csv"]),
        ({"source_kind": "S3", "source_path": "in/a"}, []),
        ({"source_path": "nowhere/"}, []),
    ],
)
def test_list_files(drop, settings, expected):
    listing_df = list_files(drop, dataset(**settings), TEN, TWELVE)
    assert to_multiset(listing_df) == to_multiset(
        [(name, LANDING_FILES[f"in/{name}"], 0) for name in expected]
    )


def test_modification_times_use_drop_zone_timezone(spark, tmp_path):
    (tmp_path / "a.csv").touch()
    os.utime(tmp_path / "a.csv", (0, TEN.replace(tzinfo=UTC).timestamp()))
    listing_df = FolderDropZone(spark, str(tmp_path), "Europe/Paris").listing(
        dataset(source_path="")
    )
    assert to_multiset(listing_df) == to_multiset([("a.csv", ELEVEN, 0)])
