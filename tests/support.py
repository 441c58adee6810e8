"""Helpers for building inputs and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from feedwright.definitions.datasets import Dataset, Field
from feedwright.dispensing.tables import SCHEMAS
from feedwright.storage.tables import as_schema

NOW = datetime(2024, 3, 12, 9, 15)


def frame(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = as_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows, *columns):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())[:3]
    missing = list((expected - actual).items())[:3]
    assert (
        not unexpected and not missing
    ), f"\nsurplus: {unexpected}\nmissing: {missing}"


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    corpus_tables = [
        name
        for name in ("documents", "embeddings")
        if Path(data_dir, f"{name}.parquet").exists()
    ]
    for name in (*SCHEMAS, *corpus_tables):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(actual_df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert actual_df.columns == list(expected.columns)
    assert_same_rows(actual_df, expected.fetchall())


def dataset(*fields, **overrides):
    """Build a dataset definition. The fields default to an integer ``id`` and a string ``value``."""
    defaults = {
        "dataset": "items",
        "provider": "ACME",
        "target_schema": "STOCK",
        "target_table": "ITEMS",
        "source_path": "in/",
    }
    return Dataset(
        column_defs=fields or (Field("id", "int"), Field("value")),
        **{**defaults, **overrides},
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value
