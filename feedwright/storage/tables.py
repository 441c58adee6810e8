"""Versioned Parquet tables that can be safely overwritten with data read from themselves."""

import hashlib
import json
import posixpath
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedwright.functions.columns import column
from feedwright.session import changed_settings
from feedwright.storage import files
from feedwright.storage.key_ranges import (
    LOWEST,
    key_to_ordinal,
    range_lower_bound,
    estimate_rows_per_file,
    split_ranges,
)

CommitMetadata = Mapping[str, Any] | None
Transform = Callable[[DataFrame], DataFrame]

_RANGE_COLUMN = "key_range"
# The folder that caches running maxima, and the commit metadata key for the last table version they cover.
_HIGHEST, _COVERED = "highest", "covered_version"
_EMPTY_DATA_STATE = {"origin": None, "folders": [], "key": None, "ranges": {}}
_INITIAL_TABLE_STATE = {"version": 0, "marks": {}, **_EMPTY_DATA_STATE}
# Keeping one writer open per range partition lets a task skip the sort, which could spill to disk.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Threads share the session config, so one must not restore it while another is still writing.
_CONCURRENT_WRITERS_LOCK = threading.Lock()


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Table:
    """A versioned table of Parquet folders, tracked by a small manifest file.

    Spark cannot overwrite a path it is reading, and a failed overwrite loses the old data. Every write therefore goes
    to a new folder, and the manifest is updated only after the write succeeds. ``marks`` is metadata committed with
    the manifest: a job records what it wrote there, so after a restart it can tell whether the write was committed.
    Only one writer at a time is supported. Merge targets are range-partitioned by key, at about ``range_rows`` rows
    per folder. A rewrite shuffles by range only if the output files would otherwise average under ``file_rows`` rows.
    For every ``compact_every`` appended folders, those smaller than ``small_bytes`` are compacted into one.
    """

    spark: SparkSession
    path: str
    range_rows: int = 4_000_000
    compact_every: int = 64
    small_bytes: int = 128 << 20
    file_rows: int = 20_000

    def __post_init__(self) -> None:
        object.__setattr__(self, "path", files.qualify_location(self.spark, self.path))

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of commits made to the table."""
        return self._state()["version"]

    @property
    def schema(self) -> StructType:
        if (schema_json := self._state().get("schema")) is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return StructType.fromJson(schema_json)

    @property
    def key(self) -> str | None:
        """The column the table is range-partitioned by, if any."""
        return self._state()["key"]

    def mark(self, name: str, default: Any = None) -> Any:
        return self._state()["marks"].get(name, default)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        state = self._state()
        return self._scan(_get_referenced_folders(state), state["origin"])

    def highest(self, column_name: str, group_by: Sequence[str] = ()) -> DataFrame:
        """Return a column's running maximum per ``group_by`` group. It never decreases, even if rows are replaced.

        The result is cached in a small side table, so each call scans only the folders written since the last call.
        """
        state = self._state()
        cache_table = Table(
            self.spark,
            f"{self.path}/{_HIGHEST}/{_hash_column_names([column_name, *group_by])}",
        )
        cached_version = cache_table.mark(_COVERED, 0)
        folders = [
            folder
            for folder in _get_referenced_folders(state)
            if _parse_folder_version(folder) > cached_version
        ]
        origin = None if cached_version else state["origin"]
        df = self._scan(folders, origin).select(*map(column, [*group_by, column_name]))
        df = df.unionByName(cache_table.read()) if cached_version else df
        max_df = df.groupBy(*map(column, group_by)).agg(
            F.max(column(column_name)).alias(column_name)
        )
        return (
            cache_table.replace(max_df, {_COVERED: state["version"]}).read()
            if folders or origin
            else max_df
        )

    def create(self, schema: StructType | str) -> "Table":
        """Create an empty table if it does not already exist."""
        if not self.exists:
            self._switch(schema=as_schema(schema).toNullable().jsonValue())
        return self

    def adopt(
        self,
        folder: str,
        schema: StructType | str,
        having: Mapping[str, Any] | None = None,
    ) -> "Table":
        """Initialize the table from existing Parquet data, which is never copied or modified.

        ``having`` filters rows by the given column values and excludes those columns from the table.
        """
        if self.exists:
            raise FileExistsError(f"There is a table at {self.path} already")
        source_schema, having = as_schema(schema), dict(having or {})
        table_schema = StructType(
            [field for field in source_schema if field.name not in having]
        )
        self._switch(
            schema=table_schema.jsonValue(),
            origin={
                "folder": folder,
                "schema": source_schema.jsonValue(),
                "having": having,
            },
        )
        return self

    def add_column(self, field: StructField) -> None:
        """Add a column if it is missing. Existing rows read it as null, and no data is rewritten."""
        if field.name not in self.schema.names:
            self._switch(schema=self.schema.add(field).toNullable().jsonValue())

    def append(self, rows: DataFrame, marks: CommitMetadata = None) -> DataFrame:
        """Append ``rows``, matching columns by name, and return them as read back from storage."""
        self._compact()
        folder, schema = self._write(rows)
        self._switch(
            marks,
            schema=schema.jsonValue(),
            folders=[*self._state()["folders"], folder],
        )
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")

    def replace(
        self, rows: DataFrame, marks: CommitMetadata = None, **options: Any
    ) -> "Table":
        """Overwrite the table with ``rows``, matching columns by name. ``options`` go to the Parquet writer."""
        folder, schema = self._write(rows, **options)
        self._switch(
            marks,
            schema=schema.jsonValue(),
            **{**_EMPTY_DATA_STATE, "folders": [folder]},
        )
        return self

    def rewrite(
        self,
        key: str,
        changed_df: DataFrame,
        transform: Transform,
        marks: CommitMetadata = None,
    ) -> None:
        """Apply ``transform`` to only the range partitions of ``key`` that contain a key from ``changed_df``.

        ``transform`` may only add rows whose keys are in ``changed_df``. Rows that were appended or partitioned by
        another key are moved into their ranges as part of the rewrite, and oversized ranges are split.
        """
        state, ordinal = self._state(), key_to_ordinal(self.schema[key])
        ranges = {int(bound): folder for bound, folder in state["ranges"].items()}
        if state["key"] != key:
            state, ranges = {
                **state,
                "folders": [*state["folders"], *ranges.values()],
            }, {LOWEST: None}
        changed_ordinals_df, affected_bounds = changed_df.select(
            ordinal.alias("place")
        ), sorted(ranges)
        if len(ranges) > 1:
            ordinals_df = changed_ordinals_df.union(
                self._scan(state["folders"], state["origin"]).select(ordinal)
            )
            affected_bounds = sorted(
                bound
                for (bound,) in ordinals_df.select(
                    range_lower_bound(F.col("place"), affected_bounds)
                )
                .distinct()
                .collect()
            )
        if affected_bounds:
            existing_df = self._scan(
                [*state["folders"], *(ranges[bound] for bound in affected_bounds)],
                state["origin"],
            )
            ordinals_df = changed_ordinals_df.union(existing_df.select(ordinal))
            bounds = split_ranges(ordinals_df, affected_bounds, self.range_rows)
            rebalance = (
                len(bounds) > 1
                and estimate_rows_per_file(ordinals_df, bounds) < self.file_rows
            )
            ranges |= self._write_ranges(
                transform(existing_df), ordinal, bounds, rebalance
            )
        self._switch(marks, **{**_EMPTY_DATA_STATE, "key": key, "ranges": ranges})

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes. They are not deleted, as readers may still use them."""
        referenced = set(_get_referenced_folders(self._state()))
        parent_folders = {posixpath.dirname(folder) for folder in referenced} - {""}
        existing = {
            *self._subfolders(""),
            *(
                subfolder
                for folder in parent_folders
                for subfolder in self._subfolders(folder)
            ),
        }
        unused = [
            f"{self.path}/{folder}"
            for folder in sorted(existing - referenced - parent_folders - {_HIGHEST})
        ]
        for folder in self._subfolders(_HIGHEST) if _HIGHEST in existing else ():
            unused += Table(self.spark, f"{self.path}/{folder}").unused_folders()
        return unused

    @property
    def _pointer(self) -> str:
        return f"{self.path}/_table.json"

    def _state(self) -> dict[str, Any]:
        if files.get_file_size(self._pointer) is None:
            return dict(_INITIAL_TABLE_STATE)
        with files.open_source(self._pointer) as stream:
            return json.load(stream)

    def _switch(self, marks: CommitMetadata = None, **changes: Any) -> None:
        state = self._state()
        state.update(
            changes,
            version=state["version"] + 1,
            marks={**state["marks"], **(marks or {})},
        )
        with files.create(self._pointer) as stream:
            stream.write(json.dumps(state).encode())

    def _subfolders(self, folder: str) -> list[str]:
        filesystem, path = files.resolve_filesystem(f"{self.path}/{folder}".rstrip("/"))
        entries = filesystem.get_file_info(fs.FileSelector(path))
        return [
            posixpath.join(folder, entry.base_name)
            for entry in entries
            if not entry.is_file
        ]

    def _bytes_in(self, folder: str) -> int:
        filesystem, path = files.resolve_filesystem(f"{self.path}/{folder}")
        return sum(
            entry.size
            for entry in filesystem.get_file_info(fs.FileSelector(path))
            if entry.is_file
        )

    def _compact(self) -> None:
        """Compact small folders so the folder count scales with data size, not appends. Large ones are left as is."""
        folders = self._state()["folders"]
        if len(folders) % self.compact_every:
            return
        small_folders = [
            folder
            for folder in folders[-self.compact_every :]
            if self._bytes_in(folder) < self.small_bytes
        ]
        if len(small_folders) > 1:
            compacted_folder, _ = self._write(
                self._scan(small_folders, None).hint("rebalance")
            )
            self._switch(
                folders=[
                    *(folder for folder in folders if folder not in small_folders),
                    compacted_folder,
                ]
            )

    def _scan(
        self, folders: Iterable[str | None], origin: Mapping[str, Any] | None
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders if folder]
        df = (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )
        if origin:
            origin_df = self.spark.read.schema(
                StructType.fromJson(origin["schema"])
            ).parquet(origin["folder"])
            for name, value in origin["having"].items():
                origin_df = origin_df.where(origin_df[name] == value).drop(name)
            df = df.unionByName(origin_df, allowMissingColumns=True)
        return df

    def _new_folder(self) -> str:
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _write(self, rows: DataFrame, **options: Any) -> tuple[str, StructType]:
        schema = self.schema if self.exists else rows.schema.toNullable()
        if unknown_columns := set(rows.columns) - set(schema.names):
            raise ValueError(
                f"The table at {self.path} has no columns {sorted(unknown_columns)}"
            )
        folder = self._new_folder()
        rows.to(schema).write.parquet(f"{self.path}/{folder}", **options)
        return folder, schema

    def _write_ranges(
        self, rows: DataFrame, ordinal: Column, bounds: list[int], rebalance: bool
    ) -> dict[int, str | None]:
        """Write ``rows`` partitioned by range, and map each lower bound to its folder (None if the range is empty)."""
        if len(bounds) == 1:
            return {bounds[0]: self._write(rows)[0]}
        folder = self._new_folder()
        partition_col = f"{_RANGE_COLUMN}_{uuid.uuid4().hex[:8]}"
        output_df = rows.to(self.schema).withColumn(
            partition_col, range_lower_bound(ordinal, bounds)
        )
        output_df = (
            output_df.hint("rebalance", partition_col) if rebalance else output_df
        )
        with _CONCURRENT_WRITERS_LOCK, changed_settings(
            output_df.sparkSession, _CONCURRENT_WRITERS_CONF
        ):
            output_df.write.partitionBy(partition_col).parquet(f"{self.path}/{folder}")
        partition_folders = {
            int(subfolder.rpartition("=")[2]): subfolder
            for subfolder in self._subfolders(folder)
            if "=" in subfolder
        }
        return dict.fromkeys(bounds) | partition_folders


def _get_referenced_folders(state: Mapping[str, Any]) -> list[str]:
    return [*state["folders"], *filter(None, state["ranges"].values())]


def _parse_folder_version(folder: str) -> int:
    """Return the table version that wrote a folder, parsed from the prefix of its name."""
    return int(folder.removeprefix("v").partition("-")[0])


def _hash_column_names(names: Sequence[str]) -> str:
    """Hash a list of column names into a path-safe folder name."""
    return hashlib.sha256(json.dumps(names).encode()).hexdigest()[:16]
