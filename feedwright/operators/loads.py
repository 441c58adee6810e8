"""Transformations for table loads: schema binding, audit columns, and single-batch and multi-file upserts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedwright.definitions.datasets import AUDIT_COLUMNS, validate_load_mode
from feedwright.functions.columns import column, quote_identifier
from feedwright.functions.times import moment
from feedwright.operators.cleaning import union_batches
from feedwright.operators.joins import Lookup
from feedwright.operators.ordering import last_row
from feedwright.storage.scratch import checkpoint

AUDIT_SCHEMA = "inserted_on timestamp_ntz, source_data string, updated_on timestamp_ntz, updated_by string"
SYSTEM_USER = "SYSTEM"

_NEW, _STORED = "_new", "_stored"


def with_audit_columns(
    rows: DataFrame, clock: datetime, source: Column | str | None = None
) -> DataFrame:
    """Add the audit columns for newly inserted rows. ``source`` is a column or a string literal."""
    return rows.withColumns(
        {
            "inserted_on": moment(clock),
            "source_data": F.lit(source).cast("string"),
            "updated_on": F.lit(None).cast("timestamp_ntz"),
            "updated_by": F.lit(None).cast("string"),
        }
    )


def update_audit_values(clock: datetime) -> dict[str, Column]:
    """Return the audit column values for a row updated by a load."""
    return {"updated_on": moment(clock), "updated_by": F.lit(SYSTEM_USER)}


def bind_by_position(
    batch: DataFrame, fields: Sequence[StructField], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast the batch's columns to ``fields`` by position, passing the ``keep`` columns through."""
    names = [name for name in batch.columns if name not in keep]
    if len(names) != len(fields):
        batch_cols = {name.lower() for name in names}
        table_cols = {field.name.lower() for field in fields}
        raise ValueError(
            f"The batch has {len(names)} columns and the table {len(fields)}. "
            f"Missing in the batch: {sorted(table_cols - batch_cols)}. Missing in the table: {sorted(batch_cols - table_cols)}."
        )
    bound_cols = (
        column(name).cast(field.dataType).alias(field.name)
        for name, field in zip(names, fields)
    )
    return batch.select(*bound_cols, *keep)


def bind_by_name(
    batch: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Match the batch's columns to ``schema`` by name and adopt its casing and types, passing ``keep`` through."""
    names = [name for name in batch.columns if name not in keep]
    fields = [schema[name] for name in resolve_column_names(schema, names)]
    return bind_by_position(batch, fields, keep)


def resolve_column_names(schema: StructType, names: Sequence[str]) -> list[str]:
    """Resolve column names against a schema, ignoring case."""
    canonical_names = {name.lower(): name for name in schema.names}
    if unknown := [name for name in names if name.lower() not in canonical_names]:
        raise ValueError(f"There are no columns {unknown} among {schema.names}")
    return [canonical_names[name.lower()] for name in names]


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with nulls."""
    existing = set(rows.columns)
    return rows.select(
        *(
            (
                quote_identifier(f.name)
                if f.name in existing
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        )
    )


def set_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows like SQL UPDATE: the condition and the assignments are evaluated against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(column(name))
            for name, value in assignments.items()
        }
    )


@dataclass(frozen=True)
class Upsert:
    """Source rows prepared for merging into a target table on ``key``.

    The aggregate expression ``change`` reduces each key's ``keyed`` rows to a struct of the non-key columns.
    A change updates its columns in every matching row, even with nulls, or is inserted if no row matches. With a
    ``clock``, an updated row keeps its insert audit columns and gets new update audit values. The ``only_if``
    predicate receives the new values as a struct and can skip an update. A null single-column key never matches,
    so all ``keyless`` rows are inserted. Composite keys are compared null-safely.

    Unmatched target rows pass through without a shuffle. If the source keys can be broadcast, the merge uses a left
    join and an anti join. Otherwise, a Bloom filter of the keys selects the target rows for a single full outer join,
    which reuses the partitioning of the source aggregation.
    """

    keyed: DataFrame
    change: Column
    keyless: DataFrame
    key: Sequence[str]
    clock: datetime | None = None
    only_if: Callable[[Column], Column] | None = None

    @classmethod
    def of_batch(
        cls,
        batch: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        keep_order: bool = False,
        **options,
    ) -> "Upsert":
        """Build an upsert that deduplicates by key, keeping the last row by ``order_by``, or by all columns if unset.

        The ``order_by`` columns are merged into the target only if ``keep_order`` is set.
        """
        validate_load_mode("upsert", key)
        # Checkpoint because the batch is read several times and its source may be expensive or nondeterministic.
        keyed, keyless = _split_null_keys(checkpoint(batch), key)
        drop_cols = () if keep_order else order_by
        value_cols = [
            name for name in batch.drop(*drop_cols).columns if name not in key
        ]
        change = last_row(
            value_cols, order_by or [_to_sortable(field) for field in batch.schema]
        )
        return cls(keyed, change, keyless.drop(*drop_cols), key, **options)

    @classmethod
    def of_files(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        clock: datetime,
        *,
        file_order: str,
        row_order: str,
    ) -> "Upsert":
        """Build a single upsert equivalent to upserting multiple files sequentially.

        ``rows`` must have the insert audit columns. Each key takes its values from its last row in its last file.
        A new key keeps its first file as the source, and is marked as updated if it also appears in a later file.
        """
        validate_load_mode("upsert", key)
        keyed, keyless = _split_null_keys(rows, key)
        value_cols = [
            name
            for name in rows.columns
            if name not in (*key, file_order, row_order, "source_data")
        ]
        latest = last_row(value_cols, [file_order, row_order])
        in_multiple_files = F.min(file_order) != F.max(file_order)
        change = latest.withField("source_data", F.min_by("source_data", file_order))
        for name, value in update_audit_values(clock).items():
            change = change.withField(
                name, F.when(in_multiple_files, value).otherwise(latest[name])
            )
        return cls(keyed, change, keyless, key, clock)

    @cached_property
    def changes(self) -> Lookup:
        """The deduplicated changes, one row per key, materialized on first access."""
        return Lookup(self._reduced)

    @cached_property
    def _reduced(self) -> DataFrame:
        key_cols = [column(name) for name in self.key]
        return (
            self.keyed.groupBy(*key_cols)
            .agg(self.change.alias(_NEW))
            .select(*key_cols, f"{_NEW}.*")
        )

    @cached_property
    def _changed_keys(self) -> Lookup:
        return Lookup(self.keyed.select(*map(column, self.key)).distinct())

    @property
    def stamp(self) -> dict[str, Column]:
        """The audit column values to set on updated rows."""
        return update_audit_values(self.clock) if self.clock else {}

    def overwritten(self, columns: Sequence[str]) -> list[str]:
        """Return the target columns that a matching change overwrites."""
        updatable_cols = set(self._reduced.columns) - {
            *self.key,
            *(AUDIT_COLUMNS if self.clock else ()),
        }
        return [name for name in columns if name in updatable_cols]

    def keys(self) -> DataFrame:
        """Return the key columns of all rows to be merged."""
        return union_batches(
            df.select(*map(column, self.key))
            for df in (self._changed_keys.rows, self.keyless)
        )

    def matched(self, target: DataFrame) -> DataFrame:
        """Return the target rows whose key matches a change."""
        return self._changed_keys.matching(
            target, self.key, null_safe=len(self.key) > 1
        )

    def merged(self, target: DataFrame) -> DataFrame:
        """Return the target with the upsert applied, keeping its columns."""
        key = self.key
        null_safe = len(self.key) > 1
        source = F.col(_NEW)
        update_cols = self.overwritten(target.columns)
        assignments = {name: source[name] for name in update_cols}
        assignments |= {
            name: value for name, value in self.stamp.items() if name in target.columns
        }
        should_update = (
            source.isNotNull() & self.only_if(source)
            if self.only_if
            else source.isNotNull()
        )

        if not self._changed_keys.can_broadcast(key) and self._changed_keys.hashes_like(
            target, key
        ):
            flagged_target = target.withColumn(_STORED, F.lit(True))
            joined = self._changed_keys.full_join(
                flagged_target, self.keyed, self.change, _NEW
            )
            insert_values = {
                name: source[name]
                for name in target.columns
                if name in self._reduced.columns
            }
            updated = set_where(joined, F.col(_STORED) & should_update, assignments)
            merged = set_where(updated, F.col(_STORED).isNull(), insert_values).drop(
                _NEW, _STORED
            )
            return union_batches([merged, align_to_schema(self.keyless, target.schema)])

        new_values = F.struct(
            F.lit(True).alias("_matched"), *map(column, update_cols)
        ).alias(_NEW)
        joined = self.changes.attach(
            target, key, columns=[new_values], null_safe=null_safe
        )
        updated_target = set_where(joined, should_update, assignments).drop(_NEW)
        inserted = align_to_schema(
            self.changes.missing_from(target, key, null_safe), target.schema
        )
        return union_batches(
            [updated_target, inserted, align_to_schema(self.keyless, target.schema)]
        )


def _to_sortable(field: StructField) -> Column:
    """Return the field as a sortable column, casting types that contain maps to string since maps are not orderable."""
    return (
        column(field.name).cast("string")
        if "map<" in field.dataType.simpleString()
        else column(field.name)
    )


def _split_null_keys(
    batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    has_null_key = column(key[0]).isNull() if len(key) == 1 else F.lit(False)
    return batch.where(~has_null_key), batch.where(has_null_key)
