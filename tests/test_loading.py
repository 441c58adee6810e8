"""Tests for stored tables and the append, replace and upsert load modes."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from feedwright.plans.loading import create_from_template, load, update_where
from feedwright.plans.lookups import update_mapping_table
from feedwright.sources.database import Database
from feedwright.storage.tables import Table
from tests.support import NOW, assert_same_rows, to_multiset, frame

ITEMS = "id bigint, value string"
EARLIER = datetime(2024, 1, 1)


def create_table(lake, schema, rows):
    table = lake.table("items")
    table.replace(frame(lake.spark, schema, rows))
    return table


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize(
    ("mode", "target", "batch", "expected"),
    [
        ("append", [(1, "a")], [(1, "b")], [(1, "a"), (1, "b")]),
        ("replace", [(1, "a")], [(2, "b")], [(2, "b")]),
        ("replace", [(1, "a")], [], []),
        (
            "upsert",
            [(1, "a"), (2, "b")],
            [(2, None), (3, "c")],
            [(1, "a"), (2, None), (3, "c")],
        ),
        (
            "upsert",
            [(None, "a")],
            [(None, "b"), (None, "b")],
            [(None, "a"), (None, "b"), (None, "b")],
        ),
        ("upsert", [(1, "a"), (1, "b")], [(1, "d"), (1, "c")], [(1, "d"), (1, "d")]),
        ("upsert", [(1, "a")], [], [(1, "a")]),
    ],
)
def test_load_modes(spark, lake, at_any_size, mode, target, batch, expected):
    table = create_table(lake, ITEMS, target)
    load(table, frame(spark, ITEMS, batch), mode, key="id")
    assert_same_rows(table.read(), expected)


def test_composite_key_matches_null_but_not_null_string(spark, lake, at_any_size):
    table = create_table(
        lake,
        "id bigint, `lot no.` string, value string, note string",
        [(1, None, "a", "kept")],
    )
    batch_df = frame(
        spark,
        "VALUE string, `Lot No.` string, ID int",
        [("b", None, 1), ("c", "NULL", 1)],
    )
    load(table, batch_df, "upsert", key=" id ,LOT NO.")
    assert_same_rows(table.read(), [(1, None, "b", "kept"), (1, "NULL", "c", None)])


def test_upsert_with_only_key_columns(spark, lake):
    table = create_table(lake, ITEMS, [(1, "a")])
    load(table, frame(spark, "id bigint", [(1,), (2,), (2,)]), "upsert", key="id")
    assert_same_rows(table.read(), [(1, "a"), (2, None)])


def test_upsert_preserves_nested_values(spark, lake, at_any_size):
    schema = (
        "id bigint, tags array<string>, extra map<string, int>, size struct<width: int>"
    )
    table = create_table(lake, schema, [(1, None, None, None)])
    load(
        table,
        frame(spark, schema, [(1, ["a"], {"b": 2}, {"width": 3})]),
        "upsert",
        key="id",
    )
    assert table.read().first() == (1, ["a"], {"b": 2}, (3,))


def test_audit_columns(spark, lake):
    table = lake.table("items")
    load(
        table,
        frame(spark, ITEMS, [(1, "a"), (2, "b")]),
        "upsert",
        key="id",
        clock=EARLIER,
        source="first",
    )
    load(
        table,
        frame(spark, ITEMS, [(2, "b"), (3, "c")]),
        "upsert",
        key="id",
        clock=NOW,
        source="second",
    )
    assert_same_rows(
        table.read(),
        [
            (1, "a", EARLIER, "first", None, None),
            (2, "b", EARLIER, "first", NOW, "SYSTEM"),
            (3, "c", NOW, "second", None, None),
        ],
    )


def test_identity_values_are_unique_and_stable(spark, lake):
    template = """
        -- One row for each item.
        create table %TARGET_DATABASE%.%TARGET_SCHEMA%.%TARGET_TABLE% (
            id BIGINT, serial BIGINT GENERATED ALWAYS AS IDENTITY, value VARCHAR(20), INSERTED_ON TIMESTAMP_NTZ
        );
    """
    table = create_from_template(lake, template, "DB", "STOCK", "ITEMS")
    load(
        table,
        frame(spark, "a int, b string", [(1, "a"), (2, "b")]),
        "append",
        clock=EARLIER,
    )
    before = dict(table.read().select("id", "serial").collect())
    reopened_table = create_from_template(lake, template, "db", "stock", "items")
    load(
        reopened_table,
        frame(spark, ITEMS, [(2, "c"), (3, "d")]),
        "upsert",
        key="id",
        clock=NOW,
    )
    after = dict(table.read().select("id", "serial").collect())
    assert (
        before.items() <= after.items()
        and after[3] > max(before.values())
        and min(before.values()) >= 1
    )
    assert to_multiset(table.read(), "id", "inserted_on") == to_multiset(
        [(1, EARLIER), (2, EARLIER), (3, NOW)]
    )


@pytest.mark.parametrize(
    ("schema", "options", "message"),
    [
        (
            "id bigint, colour string, size int",
            {"mode": "append"},
            r"batch: \['value'\].*table: \['colour', 'size'\]",
        ),
        ("id bigint", {"mode": "replace"}, "1 columns and the table 2"),
        ("id bigint, colour string", {"mode": "upsert", "key": "id"}, "colour"),
        (ITEMS, {"mode": "upsert"}, "needs a key"),
        (ITEMS, {"mode": "merge"}, "Unknown load mode"),
        (ITEMS, {"mode": "upsert", "key": "id", "strict": True}, r"key \(5,\) 2 times"),
    ],
)
def test_invalid_load_leaves_table_unchanged(spark, lake, schema, options, message):
    table = create_table(lake, ITEMS, [(1, "a")])
    with pytest.raises(ValueError, match=message):
        load(table, frame(spark, schema, [{"id": 5}, {"id": 5}]), **options)
    assert_same_rows(table.read(), [(1, "a")])


@pytest.mark.parametrize("mode", ["append", "replace", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, lake, mode):
    table = create_table(lake, ITEMS, [(1, "a")])
    batch_df = spark.range(100).withColumn(
        "value", F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise("b")
    )
    with pytest.raises(Exception, match="disk full"):
        load(table, batch_df, mode, key="id")
    assert_same_rows(table.read(), [(1, "a")])


def test_adopted_external_files_are_not_modified(spark, lake, tmp_path):
    external_path = str(tmp_path / "original")
    frame(
        spark, f"{ITEMS}, state string", [(1, "a", "live"), (2, "b", "gone")]
    ).write.parquet(external_path)
    table = lake.table("items").adopt(
        external_path, f"{ITEMS}, state string", having={"state": "live"}
    )
    table.append(frame(spark, ITEMS, [(3, "c")]))
    snapshot_df = table.read()
    assert update_where(table, F.col("id") == 1, {"value": F.lit("z")}) == 1
    assert_same_rows(table.read(), [(1, "z"), (3, "c")])
    assert_same_rows(snapshot_df, [(1, "a"), (3, "c")])
    assert spark.read.parquet(external_path).count() == 2


def test_upsert_reads_and_rewrites_only_affected_key_ranges(
    spark, tmp_path, at_any_size
):
    table = Table(spark, str(tmp_path), range_rows=100)
    expected = dict.fromkeys(range(1000), "old")
    table.append(frame(spark, ITEMS, expected.items()))
    load(table, frame(spark, ITEMS, [(0, "old")]), "upsert", key="id")
    initial_files = set(table.read().inputFiles())
    first_range_file = Path(
        urlparse(
            table.read().where("id = 0").select(F.input_file_name()).first()[0]
        ).path
    )
    original_bytes = first_range_file.read_bytes()
    first_range_file.write_text(
        "made up for the test: no longer Parquet, so reading it would fail"
    )
    for i in range(3):
        changes = {999: f"new {i}", 1000 + i: "added"}
        load(table, frame(spark, ITEMS, changes.items()), "upsert", key="id")
        expected |= changes
    first_range_file.write_bytes(original_bytes)
    assert (
        len(initial_files) > 5
        and len(initial_files - set(table.read().inputFiles())) == 1
    )
    table.append(frame(spark, ITEMS, [(-5, "appended")]))
    assert update_where(table, F.col("id") == 500, {"value": F.lit("set")}) == 1
    assert len(initial_files - set(table.read().inputFiles())) == 3
    assert_same_rows(table.read(), (expected | {-5: "appended", 500: "set"}).items())
    assert not any(
        f"{folder}/" in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_update_without_matches_writes_nothing(lake):
    table = create_table(lake, ITEMS, [(1, None)])
    assert update_where(table, F.col("value") != "a", {"value": F.lit("z")}) == 0
    assert table.version == 1


def test_update_mapping_table_adds_and_removes_rows(spark, lake):
    schema = "maker string, code string"
    table = create_table(
        lake, schema, [("a", "01"), ("a", "01"), ("a", "1"), (None, "2"), ("b", "3")]
    )
    removals_df = frame(spark, schema, [("a", "01"), (None, "2"), ("B", "3")])
    updated_df = update_mapping_table(
        table, frame(spark, "code int, maker string", [(3, "b")]), removals_df
    )
    assert_same_rows(updated_df, [("a", "1"), ("b", "3"), ("b", "3")])


def test_database_round_trip_preserves_values(spark):
    rows = [
        (1, "café ", datetime(2024, 3, 10, 1, 30, 0, 123456)),
        (None, None, None),
        (None, None, None),
    ]
    database = Database.embedded(spark)
    for _ in range(2):
        database.append(
            frame(spark, f"{ITEMS}, seen timestamp_ntz", rows), "items", batch_rows=2
        )
    assert_same_rows(database.query("SELECT * FROM items", split_on="id"), rows * 2)
