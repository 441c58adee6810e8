"""Tests for using a SQL database as a load target and report source."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from feedwright.definitions.warehouses import Warehouse
from feedwright.plans.loading import load
from feedwright.sinks.database_tables import DatabaseTable
from feedwright.sources.database import Database, Statement
from tests.support import NOW, assert_same_rows, dataset, frame

ITEMS = "id bigint, value string"
LATER = NOW + timedelta(days=1)


@pytest.fixture(scope="module")
def warehouse(spark):
    return Warehouse(Database.embedded(spark).url, connections=2)


def test_upsert_updates_inserts_and_sets_audit_columns(spark, warehouse):
    table = DatabaseTable.of(spark, warehouse, "stock", "merged", indexed=["id"])
    load(
        table,
        frame(spark, ITEMS, [(1, "a"), (2, "b"), (None, "x")]),
        "upsert",
        key="id",
        clock=NOW,
        source="one",
    )
    load(
        table,
        frame(spark, ITEMS, [(2, None), (3, "c"), (None, "x")]),
        "upsert",
        key="id",
        clock=LATER,
        source="two",
    )
    expected = [
        (1, "a", NOW, "one", None, None),
        (2, None, NOW, "one", LATER, "SYSTEM"),
        (3, "c", LATER, "two", None, None),
        (None, "x", NOW, "one", None, None),
        (None, "x", LATER, "two", None, None),
    ]
    assert_same_rows(table.read(), expected)


def test_composite_key_requires_text_width_and_is_null_safe(spark, warehouse):
    table = DatabaseTable.of(spark, warehouse, "composite", indexed=["id", "value"])
    schema = f"{ITEMS}, units int"
    with pytest.raises(ValueError, match="need a width"):
        table.create(schema)
    table = replace(table, text_widths={"value": 10})
    for rows in ([(1, None, 1), (1, "a", 2)], [(1, None, 3), (None, "a", 4)]):
        load(table, frame(spark, schema, rows), "upsert", key="id, value")
    assert_same_rows(table.read(), [(1, None, 3), (1, "a", 2), (None, "a", 4)])


def test_failed_load_rolls_back_rows_and_batch_markers(spark, warehouse):
    table = DatabaseTable.of(spark, warehouse, "guarded")
    load(table, frame(spark, ITEMS, [(1, "old")]), "append", marks={"batch": 1})
    table.database.transact([Statement('ALTER TABLE guarded ADD CHECK ("id" > 0)')])
    with pytest.raises(Py4JJavaError, match="check constraint"):
        load(
            table,
            frame(spark, ITEMS, [(2, "new"), (-1, "refused")]),
            "replace",
            marks={"batch": 2},
        )
    assert_same_rows(table.read(), [(1, "old")])
    assert table.mark("batch") == 1


def test_text_exceeding_column_width_raises_instead_of_truncating(spark, warehouse):
    table = DatabaseTable.of(
        spark, replace(warehouse, text_widths=(("value", 3),)), "narrow"
    )
    with pytest.raises(SparkRuntimeException, match="longer than 3 characters"):
        load(table, frame(spark, ITEMS, [(1, "four")]), "append")


def test_rows_staged_twice_are_loaded_once(spark, warehouse, monkeypatch):
    original_append = Database.append
    write_counts = iter([2, 1])

    def append_repeatedly(database, rows, table):
        for _ in range(next(write_counts)):
            original_append(database, rows, table)

    monkeypatch.setattr(Database, "append", append_repeatedly)
    table = DatabaseTable.of(spark, warehouse, "retried")
    rows = [(1, "a"), (1, "a")]
    load(table, frame(spark, ITEMS, rows), "append")
    assert_same_rows(table.read(), rows)


def test_text_filters_are_pushed_down_only_for_columns_with_a_width(
    spark, warehouse, capsys
):
    table = DatabaseTable.of(
        spark, replace(warehouse, text_widths=(("day", 8),)), "dated"
    )
    table.create(f"{ITEMS}, day string").read().where(
        "day >= '20240101' AND value = 'a'"
    ).explain("formatted")
    query_plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(day,20240101)" in query_plan
        and "EqualTo(value" not in query_plan
    )
