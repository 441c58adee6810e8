"""Byte-level tests for exported files."""

import csv
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Field, FileFormat
from feedwright.plans.lookups import export_contact_lists
from feedwright.sinks.exports import write_file, write_files
from feedwright.sinks.layouts import control_layout, csv_layout, workbook_layout
from feedwright.sinks.workbooks import MAX_SHEET_ROWS
from feedwright.sources.readers import read_files
from tests import brute_force
from tests.support import NOW, assert_same_rows, frame

MARCH_FIRST = date(2024, 3, 1)


@pytest.fixture
def render(tmp_path):
    def write_and_read_bytes(df, layout, **options):
        file_info = write_file(
            df, str(tmp_path), "out/a file", layout, order_by=df.columns[:1], **options
        ).first()
        content = (tmp_path / "out/a file").read_bytes()
        assert file_info.size_bytes == len(content)
        assert [path.name for path in (tmp_path / "out").iterdir()] == ["a file"]
        return content

    return write_and_read_bytes


def test_csv_quoting_and_layout_options(spark, render):
    df = frame(
        spark,
        '`"ID"` int, NOTE string',
        [(2, None), (1, "a,b"), (3, ' "é"\n'), (4, " a|b "), (5, "")],
    )
    body = '1,"a,b"\r\n2,\r\n3," ""é""\n"\r\n4, a|b \r\n5,\r\n'.encode()
    assert render(df, csv_layout(df.schema)) == b"ID,NOTE\r\n" + body
    assert (
        render(df, csv_layout(df.schema, header=False, counted=True))
        == b"Records|5\n" + body
    )
    assert (
        render(df.limit(0), csv_layout(df.schema, counted=True))
        == b"Records|0\nID,NOTE\r\n"
    )
    assert render(df, csv_layout(df.schema, sep="|", line_end="\n")).endswith(
        b'4|" a|b "\n5|\n'
    )


def test_single_column_csv_quotes_empty_field(spark, render):
    df = frame(spark, "note string", [(None,), ("a",)])
    assert render(df, csv_layout(df.schema)) == b'note\r\n""\r\na\r\n'


def test_control_file_layouts(spark, render):
    df = frame(
        spark,
        "record string, paid string",
        [("r1", "1000.25"), ("r,2", "234.25"), ("r3", None)],
    )
    output_schema = df.select("record").schema
    trailer = b"F000000003+00000001234.50\n"
    multi_row_layout = control_layout(output_schema, MARCH_FIRST)
    assert (
        render(df, multi_row_layout, amount="paid")
        == b"H2024030122\r\nr,2\r\nr1\r\nr3\r\n" + trailer
    )
    single_row_layout = control_layout(output_schema, MARCH_FIRST, single_row=True)
    assert (
        render(df, single_row_layout, amount="paid")
        == b'H2024030122"r,2",r1,r3\r\n' + trailer
    )


@pytest.mark.parametrize(
    ("amounts", "trailer"),
    [
        ([], b"F000000000+00000000000.00\n"),
        (["-0.05"], b"F000000001-00000000000.05\n"),
        (["9999999999999999.99", "0.02"], b"F000000002+10000000000000000.01\n"),
    ],
)
def test_control_totals_are_exact_and_not_truncated(spark, render, amounts, trailer):
    df = frame(spark, "paid decimal(18,2)", [(Decimal(amount),) for amount in amounts])
    assert render(df, control_layout(df.schema, MARCH_FIRST), amount="paid").endswith(
        b"\r\n" + trailer
    )


def test_workbook_round_trip(spark, render):
    notes = ["007", " <a> & <>\r\n📦 ", "\x01_x0041_", "", None]
    df = frame(
        spark,
        "id int, note string, flag boolean, day date, seen timestamp_ntz",
        [
            (row_id, note, True, MARCH_FIRST, datetime(2024, 3, 1, 12))
            for row_id, note in enumerate(notes)
        ],
    )
    content = render(df, workbook_layout(df.schema))
    cells = brute_force.parse_first_sheet(content)
    assert cells[1][:5] == df.columns and cells[2][:5] == [
        "0",
        "007",
        "1",
        "45352.0",
        "45352.5",
    ]
    files_df = frame(
        spark,
        "file_name string, source binary, size_bytes bigint",
        [("a", content, len(content))],
    )
    parsed_df = read_files(
        files_df, FileFormat("xlsx"), [Field("id"), Field("note")]
    ).select("row_no", "note")
    assert_same_rows(
        parsed_df, [(row_no, note or None) for row_no, note in enumerate(notes, 2)]
    )


def test_sheet_exceeding_row_limit_is_rejected_before_writing(spark, tmp_path):
    df = spark.range(MAX_SHEET_ROWS + 1).withColumn(
        "file_key", F.when(F.col("id") == 0, "short").otherwise("long")
    )
    layout = workbook_layout(df.select("id").schema)
    with pytest.raises(ValueError, match="long would have 1,048,577 rows"):
        write_files(df, str(tmp_path), layout)
    assert not list(tmp_path.iterdir())
    write_files(df.where("id <> 1"), str(tmp_path), layout)
    assert zipfile.ZipFile(tmp_path / "long").testzip() is None


@pytest.mark.parametrize("piece_bytes", [1000, 1 << 30], ids=["many tasks", "one task"])
def test_skewed_export_writes_complete_sorted_files(
    spark, tmp_path, as_if_large, piece_bytes
):
    file_key = F.when(F.col("id") % 3 == 0, "large").otherwise(
        (F.col("id") % 300).cast("string")
    )
    df = spark.range(90_000, numPartitions=7).withColumn("file_key", file_key)
    layout = csv_layout(df.select("id").schema, counted=True)
    manifest_df = write_files(
        df,
        str(tmp_path),
        layout,
        order_by=[F.desc("id")],
        amount="id",
        piece_bytes=piece_bytes,
    )

    exported_ids = []
    for file_info in manifest_df.collect():
        count_line, header, *records = csv.reader(
            (tmp_path / file_info.file_key).open(newline="")
        )
        ids = [int(value) for value, in records]
        assert (count_line, header) == (
            [f"Records|{len(ids)}"],
            ["id"],
        ) and ids == sorted(ids, reverse=True)
        assert (file_info.total, file_info.size_bytes) == (
            sum(ids),
            (tmp_path / file_info.file_key).stat().st_size,
        )
        exported_ids += ids
    assert (
        sorted(exported_ids) == list(range(90_000))
        and len(list(tmp_path.iterdir())) == 201
    )


def test_rejects_path_traversal_in_file_key(spark, tmp_path):
    with pytest.raises(Exception, match="leaves its folder"):
        write_file(
            spark.range(1),
            str(tmp_path / "exports"),
            "../escaped.csv",
            csv_layout(spark.range(1).schema),
        )


def test_export_contact_lists_writes_files_and_history(spark, lake, tmp_path):
    contact_lists = {
        "full": frame(
            spark,
            "PERSON_ID int, referral_id int, order_id int, rx_number string",
            [(1, 2, 3, "04")],
        ),
        "partial": frame(spark, "person_id int, order_id int", [(5, 6)]),
        "empty": frame(spark, "Person_Id int", []),
    }
    export_contact_lists(
        contact_lists,
        str(tmp_path / "lists"),
        history_table := lake.table("history"),
        NOW,
    )
    assert (
        tmp_path / "lists/full.csv"
    ).read_bytes() == b"person_id,referral_id,order_id,rx_number\n1,2,3,04\n"
    assert (tmp_path / "lists/empty.csv").read_bytes() == b"person_id\n"
    assert_same_rows(
        history_table.read(),
        [(1, 2, 3, "04", "full", NOW), (5, None, None, None, "partial", NOW)],
    )
