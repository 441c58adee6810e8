"""Fixtures for the corpus tests."""

from pathlib import Path

import duckdb
import pytest


@pytest.fixture
def corpus_dir(small_data_dir):
    return str(Path(small_data_dir).with_name("sf0.01"))


@pytest.fixture
def corpus_sql(corpus_dir):
    """Return a function that runs a DuckDB query against the sample corpus."""
    connection = duckdb.connect()
    for table_name in ("documents", "labels", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{corpus_dir}/{table_name}.parquet'"
        )
    return lambda sql: connection.sql(sql).fetchall()
