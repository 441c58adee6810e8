"""External SQL database tables, used as load targets and report inputs."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from feedwright.definitions.warehouses import Warehouse
from feedwright.functions.columns import column
from feedwright.operators.cleaning import union_batches
from feedwright.operators.loads import Upsert, align_to_schema
from feedwright.sources.database import Database, Statement, identifier
from feedwright.storage.scratch import checkpoint_with_metrics
from feedwright.storage.tables import CommitMetadata, as_schema

_MARKS_SCHEMA = "name string, content string"
_MARK_WIDTHS = {"name": 1000}
_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the same load interface as a lake ``Table``.

    Parallel connections cannot share a transaction, so tasks write to a staging table and the database then applies
    the staged rows and the commit metadata in one transaction. A load that fails at any point leaves the existing
    rows intact. The database must support standard SQL MERGE and double-quoted identifiers. New tables get an index
    on the ``indexed`` columns.
    """

    database: Database
    name: str
    indexed: Sequence[str] = ()
    text_widths: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+){0,2}", self.name):
            raise ValueError(f"{self.name!r} is no plain table name")

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        warehouse: Warehouse,
        *name_parts: str,
        indexed: Sequence[str] = (),
    ) -> "DatabaseTable":
        database = Database(
            spark, warehouse.url, dict(warehouse.properties), warehouse.connections
        )
        return cls(
            database,
            ".".join(filter(None, name_parts)),
            indexed,
            dict(warehouse.text_widths),
        )

    @property
    def path(self) -> str:
        """The table's unique identifier, built from the JDBC URL and the table name."""
        return f"{self.database.url}/{self.name.lower()}"

    @property
    def exists(self) -> bool:
        return self.database.has_table(self.name)

    @property
    def schema(self) -> StructType:
        jdbc_schema = self.database.query(f"SELECT * FROM {self.name}").schema
        return StructType([StructField(f.name, f.dataType) for f in jdbc_schema])

    def mark(self, name: str, default: Any = None) -> Any:
        if not self.database.has_table(self._marks):
            return default
        metadata = dict(self.database.query(f"SELECT * FROM {self._marks}").collect())
        return json.loads(metadata[name]) if name in metadata else default

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned on an integer column, with column pruning and predicate pushdown."""
        schema = self.schema
        integer_cols = [f.name for f in schema if isinstance(f.dataType, IntegralType)]
        partition_col = min(
            integer_cols, key=lambda name: name not in self.indexed, default=None
        )
        df = self.database.query(f"SELECT * FROM {self.name}", partition_col)
        unbounded_text_cols = [
            f.name
            for f in schema
            if f.dataType == StringType() and f.name not in self.text_widths
        ]
        # Spark only pushes down filters on bare columns, so the no-op concat keeps filters on these columns in Spark.
        return df.withColumns(
            {name: F.concat(column(name), F.lit("")) for name in unbounded_text_cols}
        )

    def create(self, schema: StructType | str) -> "DatabaseTable":
        """Create an empty table if it does not already exist."""
        if not self.exists:
            schema = as_schema(schema)
            key_fields = [
                f for f in schema if f.name.lower() in map(str.lower, self.indexed)
            ]
            if any(
                f.dataType == StringType() and f.name not in self.text_widths
                for f in key_fields
            ):
                raise ValueError(
                    f"The text columns in the key of {self.name} need a width"
                )
            self.database.create(self.name, schema, self.text_widths)
            if key_fields:
                index_cols = _format_identifiers([f.name for f in key_fields])
                self.database.transact(
                    [
                        Statement(
                            f"CREATE INDEX key_{_random_suffix()} ON {self.name} ({index_cols})"
                        )
                    ]
                )
        return self

    def append(self, df: DataFrame, metadata: CommitMetadata = None) -> None:
        """Append ``df`` to the table, matching columns by name."""
        with self._staged(df) as staging_table:
            self._commit([self._insert(staging_table, df.columns)], metadata)

    def replace(self, df: DataFrame, metadata: CommitMetadata = None) -> None:
        """Overwrite the table with ``df``, matching columns by name."""
        with self._staged(df) as staging_table:
            self._commit(
                [f"DELETE FROM {self.name}", self._insert(staging_table, df.columns)],
                metadata,
            )

    def merge(self, upsert: Upsert, metadata: CommitMetadata = None) -> None:
        """Run an upsert as a MERGE in the database. Only the changes are sent; Spark does not read the target rows."""
        if upsert.only_if:
            raise ValueError("A database table takes only unconditional upserts")
        source_schema = StructType(
            [f for f in self.schema if f.name in upsert.changes.rows.columns]
        )
        source_df = union_batches(
            align_to_schema(df, source_schema)
            for df in (upsert.changes.rows, upsert.keyless)
        )
        stamp_aliases = {
            name: f"stamp_{_random_suffix()}"
            for name in upsert.stamp
            if name in source_schema.names
        }
        update_values = {
            name: self._staged_value(name)
            for name in upsert.overwritten(source_schema.names)
        }
        update_values |= {
            name: self._staged_value(name, alias)
            for name, alias in stamp_aliases.items()
        }
        assignments = ", ".join(
            f"{identifier(name)} = {value}" for name, value in update_values.items()
        )
        update_clause = (
            f"WHEN MATCHED THEN UPDATE SET {assignments}" if update_values else ""
        )
        insert_clause = f"WHEN NOT MATCHED THEN INSERT ({_format_identifiers(source_schema.names)}) VALUES ({self._staged_values(source_schema.names)})"
        with self._staged(
            source_df.withColumns(
                {alias: upsert.stamp[name] for name, alias in stamp_aliases.items()}
            )
        ) as staging_table:
            merge_clause = f"MERGE INTO {self.name} t USING {staging_table} s"
            self._commit(
                [
                    f"{merge_clause} ON {self._same_key(upsert.key)} {update_clause} {insert_clause}"
                ],
                metadata,
            )

    @property
    def _marks(self) -> str:
        return f"{self.name}_marks"

    def _same_key(self, key: Sequence[str]) -> str:
        """Build the MERGE condition. Composite keys use null-safe equality; a null single-column key never matches."""
        conditions = []
        for name in key:
            target = f"t.{identifier(name)}"
            source = self._staged_value(name)
            conditions.append(
                f"{target} = {source}"
                if len(key) == 1
                else f"({target} = {source} OR {target} IS NULL AND {source} IS NULL)"
            )
        return " AND ".join(conditions)

    def _insert(self, staging_table: str, columns: Sequence[str]) -> str:
        return f"INSERT INTO {self.name} ({_format_identifiers(columns)}) SELECT {self._staged_values(columns)} FROM {staging_table} s"

    def _staged_value(self, name: str, source_col: str | None = None) -> str:
        """Return the SQL expression for a staging column, cast to the target column's type where needed."""
        value = f"s.{identifier(source_col or name)}"
        return (
            f"CAST({value} AS VARCHAR({self.text_widths[name]}))"
            if name in self.text_widths
            else value
        )

    def _staged_values(self, columns: Sequence[str]) -> str:
        return ", ".join(map(self._staged_value, columns))

    def _within_widths(self, df: DataFrame) -> DataFrame:
        """Add length checks that fail the job on strings the database would silently truncate."""
        for name in self.text_widths.keys() & df.columns:
            text, width = column(name), self.text_widths[name]
            length_error = F.raise_error(
                f"A value of {name} is longer than {width} characters"
            )
            df = df.withColumn(
                name, F.when(F.length(text) > width, length_error).otherwise(text)
            )
        return df

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield the table's name, and drop it on exit.

        A task lost just after committing is retried and writes duplicates. A row count check detects this, and
        staging is retried with a new table.
        """
        df, (expected_count,) = checkpoint_with_metrics(
            self._within_widths(df), [F.count("*")]
        )
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"{self.name}_{_random_suffix()}"
            # Spark binds null strings with its default JDBC type, which a VARCHAR column may reject.
            self.database.create(staging_table, df.schema, text_widths={})
            try:
                self.database.append(df, staging_table)
                if (
                    self.database.query(
                        f"SELECT COUNT(*) AS staged FROM {staging_table}"
                    ).first()[0]
                    == expected_count
                ):
                    yield staging_table
                    return
            finally:
                self.database.transact([Statement(f"DROP TABLE {staging_table}")])
        raise RuntimeError(
            f"The rows for {self.name} were not staged exactly once in {_STAGING_ATTEMPTS} attempts"
        )

    def _commit(self, dml_statements: Sequence[str], metadata: CommitMetadata) -> None:
        statements = list(map(Statement, dml_statements))
        if metadata and not self.database.has_table(self._marks):
            self.database.create(self._marks, as_schema(_MARKS_SCHEMA), _MARK_WIDTHS)
        for name, value in (metadata or {}).items():
            statements.append(
                Statement(f'DELETE FROM {self._marks} WHERE "name" = ?', (name,))
            )
            statements.append(
                Statement(
                    f"INSERT INTO {self._marks} VALUES (?, ?)",
                    (name, json.dumps(value)),
                )
            )
        self.database.transact(statements)


def _random_suffix() -> str:
    return uuid.uuid4().hex[:12]


def _format_identifiers(names: Sequence[str]) -> str:
    return ", ".join(map(identifier, names))
