"""Creating, loading and updating stored tables."""

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, StringType, StructField, StructType, VarcharType

from feedwright.definitions.datasets import (
    AUDIT_COLUMNS,
    Dataset,
    parse_key_columns,
    validate_load_mode,
)
from feedwright.functions.columns import column
from feedwright.operators import loads
from feedwright.operators.loads import AUDIT_SCHEMA, Upsert
from feedwright.sinks.database_tables import DatabaseTable
from feedwright.storage.lake import Lake
from feedwright.storage.tables import CommitMetadata, Table

log = logging.getLogger(__name__)

# Placeholders that a table template may use for the parts of the qualified table name.
NAME_TOKENS = ("%TARGET_DATABASE%", "%TARGET_SCHEMA%", "%TARGET_TABLE%")

_CREATE_TABLE = re.compile(
    r"\bCREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([\w.]+)\s*\((.*)\)[\s;]*\Z",
    re.I | re.S,
)
_IDENTITY_CLAUSE = re.compile(
    r"\bGENERATED\s+(?:ALWAYS|BY\s+DEFAULT)\s+AS\s+IDENTITY\b", re.I
)
_IDENTITY_COMMENT = "identity"
_SOURCE_COLUMN = "_source"

Target = Table | DatabaseTable


def get_target_table(lake: Lake, dataset: Dataset) -> Target:
    """Return the dataset's target table: in its warehouse if one is configured, otherwise in the lake."""
    if dataset.warehouse:
        return DatabaseTable.of(
            lake.spark, dataset.warehouse, *dataset.target_name, indexed=dataset.key
        )
    return lake.table(*dataset.target_name)


def create_from_template(
    lake: Lake,
    template: str,
    database: str,
    schema: str,
    table: str,
    required_ddl: str | None = None,
) -> Table:
    """Create a table from a ``CREATE TABLE`` template if it does not exist, and return it.

    Columns use Spark SQL types. A ``GENERATED ALWAYS AS IDENTITY`` column is populated by ``load``.
    ``required_ddl`` declares columns that are always included, overriding their definitions in the template.
    """
    for token, name in zip(NAME_TOKENS, (database, schema, table)):
        template = template.replace(token, name)
    statement = _CREATE_TABLE.search(template)
    if statement is None:
        raise ValueError("A table template must read CREATE TABLE <name> (<columns>)")
    # Parquet has no identity columns, so the declaration is stored as a column comment.
    template_schema = StructType.fromDDL(
        _IDENTITY_CLAUSE.sub(f"COMMENT '{_IDENTITY_COMMENT}'", statement[2])
    )
    required_schema = StructType.fromDDL(required_ddl) if required_ddl else StructType()
    template_fields = [
        _as_stored(field)
        for field in template_schema
        if field.name.lower() not in required_schema.names
    ]
    return lake.table(*statement[1].split(".")).create(
        StructType([*template_fields, *required_schema])
    )


def create_like(table: Target, fields: Sequence[StructField]) -> Target:
    """Create the table with the given fields plus the audit columns, if it does not exist."""
    if table.exists:
        return table
    data_fields = [field for field in fields if field.name.lower() not in AUDIT_COLUMNS]
    return table.create(StructType([*data_fields, *StructType.fromDDL(AUDIT_SCHEMA)]))


def load(
    table: Target,
    batch: DataFrame,
    mode: str,
    *,
    key: str | Sequence[str] | None = None,
    clock: datetime | None = None,
    source: Column | str | None = None,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    strict: bool = False,
    marks: CommitMetadata = None,
) -> None:
    """Atomically append, replace or upsert a batch. A missing table is created from the batch's schema.

    ``columns`` selects the batch columns to load, by default all. Append and replace bind them by position,
    skipping any identity column; upsert binds them by name. If ``clock`` is given, the audit columns are populated
    automatically, and ``source`` (a string literal or a column of the batch) is written to ``source_data``.

    An upsert keeps the last row per key by ``order_by``; with ``strict``, duplicate keys raise an error instead.
    """
    key = parse_key_columns(key)
    validate_load_mode(mode, key)
    order_columns = {
        f"_order_{index}": column(name) for index, name in enumerate(order_by)
    }
    # Internal columns are passed through until they are used, but are not bound to the table's columns.
    internal_columns = {_SOURCE_COLUMN: F.lit(source), **order_columns}
    batch = batch.withColumns(internal_columns).select(
        *map(column, columns or batch.columns), *internal_columns
    )
    data_fields = [
        field for field in batch.schema if field.name not in internal_columns
    ]
    schema = (
        create_like(table, data_fields)
        if clock
        else table.create(StructType(data_fields))
    ).schema

    if mode == "upsert":
        df = loads.bind_by_name(batch, schema, keep=list(internal_columns))
    else:
        df = loads.bind_by_position(
            batch,
            get_positional_fields(schema, batch.columns),
            keep=list(internal_columns),
        )
    df = (
        loads.with_audit_columns(df, clock, F.col(_SOURCE_COLUMN)) if clock else df
    ).drop(_SOURCE_COLUMN)

    if mode == "upsert":
        key = loads.resolve_column_names(df.schema, key)
        if strict:
            _assert_unique_keys(df, key)
        merge(table, Upsert.of_batch(df, key, list(order_columns), clock=clock), marks)
    else:
        write = table.append if mode == "append" else table.replace
        write(fill_identity_column(table, loads.align_to_schema(df, schema)), marks)


def merge(table: Target, upsert: Upsert, marks: CommitMetadata = None) -> None:
    """Apply an upsert. For a lake table, only the affected ranges of the first key column are rewritten."""
    if isinstance(table, DatabaseTable):
        table.merge(upsert, marks)
    else:
        table.rewrite(
            upsert.key[0],
            upsert.keys(),
            lambda df: fill_identity_column(table, upsert.merged(df)),
            marks,
        )


def get_positional_fields(
    schema: StructType, batch_columns: Sequence[str] = ()
) -> list[StructField]:
    """Return the fields to bind by position, excluding identity columns and audit columns not in ``batch_columns``."""
    excluded_columns = set(AUDIT_COLUMNS) - {name.lower() for name in batch_columns}
    return [
        field
        for field in schema
        if field.name.lower() not in excluded_columns and not _is_identity(field)
    ]


def fill_identity_column(table: Target, df: DataFrame) -> DataFrame:
    """Fill nulls in the table's identity column with unique IDs greater than the stored maximum.

    The IDs are not consecutive, which lets each task generate its own without a shuffle.
    """
    for field in filter(_is_identity, table.schema):
        existing_df = (
            table.read()
            if isinstance(table, DatabaseTable)
            else table.highest(field.name)
        )
        max_id = existing_df.agg(F.max(column(field.name))).first()[0] or 0
        new_id = (F.monotonically_increasing_id() + (max_id + 1)).cast(field.dataType)
        df = df.withColumn(field.name, F.coalesce(column(field.name), new_id))
    return df


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Update the rows that match ``condition`` and return their count. Nothing is written if no row matches.

    If the table is range-partitioned by a key that is not being updated, only ranges with a match are rewritten.
    """
    matching_df = table.read().where(condition)
    apply_update = partial(
        loads.set_where, condition=condition, assignments=assignments
    )
    match_count = matching_df.count()
    if (
        match_count
        and table.key
        and table.key.lower() not in map(str.lower, assignments)
    ):
        table.rewrite(table.key, matching_df, apply_update)
    elif match_count:
        table.replace(apply_update(table.read()))
    log.info("Updated %d rows of %s", match_count, table.path)
    return match_count


def _as_stored(field: StructField) -> StructField:
    """Convert CHAR and VARCHAR to STRING, as Parquet has no length limits, and lowercase audit column names."""
    name = field.name.lower() if field.name.lower() in AUDIT_COLUMNS else field.name
    data_type = (
        StringType()
        if isinstance(field.dataType, (CharType, VarcharType))
        else field.dataType
    )
    return StructField(name, data_type, metadata=field.metadata)


def _is_identity(field: StructField) -> bool:
    return field.metadata.get("comment") == _IDENTITY_COMMENT


def _assert_unique_keys(df: DataFrame, key: Sequence[str]) -> None:
    keyed_df = df.where(column(key[0]).isNotNull()) if len(key) == 1 else df
    key_counts = keyed_df.groupBy(F.struct(*map(column, key)).alias("key")).count()
    if duplicate := key_counts.where(F.col("count") > 1).first():
        raise ValueError(
            f"The batch holds the key {tuple(duplicate.key)} {duplicate['count']} times"
        )
