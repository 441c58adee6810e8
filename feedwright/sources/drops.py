"""Drop zones: the locations where providers deliver their files.

A listing has the columns ``file_name`` (the path relative to the dataset's ``source_path``), ``modified_at`` and
``size_bytes``. Listings are built directly as DataFrames, so a drop zone can hold millions of files.
"""

import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Dataset
from feedwright.functions.columns import all_of
from feedwright.functions.names import is_data_file
from feedwright.functions.times import moment
from feedwright.operators.cleaning import union_batches_with_label
from feedwright.operators.joins import Lookup
from feedwright.storage.files import resolve_filesystem, qualify_location, safe_join
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tasks import repartition_files, run_concurrently

_ENTRY_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)
_ENTRY_DDL = "file_name string, modified_at timestamp_ntz, size_bytes bigint"
_ENTRY_BATCH_SIZE = 10_000


class DropZone(Protocol):
    def listing(self, dataset: Dataset) -> DataFrame:
        """List the dataset's files."""

    def with_source(self, dataset: Dataset, requested_files: Lookup) -> DataFrame:
        """Return the requested files, identified by listing columns, with their location or content as ``source``."""


@dataclass(frozen=True)
class FolderDropZone:
    """A drop zone backed by folders under ``root``. Modification times are reported as local time in ``time_zone``.

    Listing runs on the executors. Spark's own file index would hold every entry on the driver, and it skips
    empty files and names that start with an underscore or a dot, which the ledger must track.
    """

    spark: SparkSession
    root: str
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        object.__setattr__(self, "root", qualify_location(self.spark, self.root))

    def listing(self, dataset: Dataset) -> DataFrame:
        filesystem, root_path = resolve_filesystem(self.root)
        if (
            filesystem.get_file_info(root_path.rstrip("/") or "/").type
            == fs.FileType.NotFound
        ):
            raise FileNotFoundError(f"There is no drop at {self.root}")
        folder, single_file_name = _split_source_path(dataset)
        expand_entries = partial(_list_entries, safe_join(self.root, folder))
        entries_df = self.spark.range(1, numPartitions=1).select(
            F.lit(single_file_name or "/").alias("file_name")
        )
        entries_df = entries_df.mapInArrow(partial(expand_entries, False), _ENTRY_DDL)
        if dataset.source_kind == "S3":
            # The top level often has only a few years or sites, so parallelize the recursive listing one level down.
            for recursive in (False, True):
                subfolders_df = entries_df.repartition(
                    self.spark.sparkContext.defaultParallelism, "file_name"
                )
                entries_df = subfolders_df.mapInArrow(
                    partial(expand_entries, recursive), _ENTRY_DDL
                )
        local_time = F.convert_timezone(
            F.lit("UTC"), F.lit(self.time_zone), "modified_at"
        )
        files_df = entries_df.where(_is_dataset_file(dataset, F.col("file_name")))
        # Files keep arriving, so checkpoint the listing to give all downstream steps the same snapshot.
        return checkpoint(files_df.withColumn("modified_at", local_time))

    def with_source(self, dataset: Dataset, requested_files: Lookup) -> DataFrame:
        folder = safe_join(self.root, _split_source_path(dataset)[0])
        repartitioned_df = repartition_files(
            requested_files.rows, ["file_name"], requested_files.count
        )
        return repartitioned_df.withColumn(
            "source", F.concat(F.lit(folder), "file_name")
        )


@dataclass(frozen=True)
class TableDropZone:
    """A drop zone backed by a table or stream of ``file_path``, ``modified_at``, ``size_bytes`` and ``file_bytes``.

    A ``location`` column may be provided instead of ``file_bytes``.
    """

    files: DataFrame

    def contents(self, dataset: Dataset) -> DataFrame:
        """Return the listing with each file's content or location as ``source``."""
        source = F.col(
            "file_bytes" if "file_bytes" in self.files.columns else "location"
        )
        return self._own_files(dataset).select(
            *_ENTRY_SCHEMA.names, source.alias("source")
        )

    def data_files(self, dataset: Dataset) -> DataFrame:
        """Return ``contents``, excluding a paired feed's trigger files and other non-data files."""
        files_df = self.contents(dataset)
        return (
            files_df.where(is_data_file(F.col("file_name")))
            if dataset.paired
            else files_df
        )

    def listing(self, dataset: Dataset) -> DataFrame:
        return self._own_files(dataset).select(_ENTRY_SCHEMA.names)

    def with_source(self, dataset: Dataset, requested_files: Lookup) -> DataFrame:
        return requested_files.matching_in_place(
            self.contents(dataset).select(*requested_files.rows.columns, "source"),
            ["file_name"],
        )

    def _own_files(self, dataset: Dataset) -> DataFrame:
        folder, single_file_name = _split_source_path(dataset)
        path = F.col("file_path")
        file_name = F.substr(path, F.lit(len(folder) + 1))
        in_source_path = (
            path == dataset.source_path if single_file_name else path.startswith(folder)
        )
        return self.files.where(
            in_source_path & _is_dataset_file(dataset, file_name)
        ).withColumn("file_name", file_name)


def list_files(
    drop: DropZone,
    dataset: Dataset,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """List the dataset's files modified between ``start`` and ``end``, and since its ``date_start``.

    The bounds are inclusive for an SFTP source and exclusive for an S3 source.
    """
    modified_at = F.col("modified_at")
    inclusive = dataset.source_kind == "SFTP"
    comparisons = [
        (moment(bound), modified_at) for bound in (start, dataset.date_start) if bound
    ]
    comparisons += [(modified_at, moment(end))] if end else []
    return drop.listing(dataset).where(
        all_of(a <= b if inclusive else a < b for a, b in comparisons)
    )


def list_datasets(
    spark: SparkSession,
    drop: DropZone,
    datasets: Iterable[Dataset],
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run ``list_files`` for every enabled dataset and union the results, with a ``dataset`` name column."""
    enabled = [dataset for dataset in datasets if dataset.enabled]
    listings = run_concurrently(
        spark, (partial(list_files, drop, dataset, start, end) for dataset in enabled)
    )
    return union_batches_with_label(
        {dataset.dataset: files_df for dataset, files_df in zip(enabled, listings)},
        "dataset",
    )


def _split_source_path(dataset: Dataset) -> tuple[str, str]:
    """Split the source path into a folder and a file name. Only an S3 path without a trailing slash has a file name."""
    path = dataset.source_path
    if dataset.source_kind == "SFTP" and path and not path.endswith("/"):
        path += "/"
    file_name = posixpath.basename(path)
    return path.removesuffix(file_name), file_name


def _is_dataset_file(dataset: Dataset, file_name: Column) -> Column:
    is_file = (file_name != "") & ~file_name.endswith("/")
    if dataset.source_kind == "S3":
        return is_file
    return is_file & ~file_name.contains("/") & file_name.contains(dataset.file_prefix)


def _list_entries(
    folder: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand folder entries (names ending in a slash) into their contents, and fetch any missing file metadata."""
    filesystem, base_path = resolve_filesystem(folder)
    base_path = base_path.rstrip("/") + "/"

    def to_entry(info: fs.FileInfo) -> dict:
        name = info.path.removeprefix(base_path)
        if not info.is_file:
            return {"file_name": f"{name}/"}
        return {
            "file_name": name,
            "modified_at": info.mtime_ns // 1000,
            "size_bytes": info.size,
        }

    for batch in batches:
        file_entries = []
        for entry in batch.to_pylist():
            path = (base_path + entry["file_name"]).rstrip("/")
            if entry.get("size_bytes") is not None:
                file_entries.append(entry)
            elif entry["file_name"].endswith("/"):
                children = filesystem.get_file_info(
                    fs.FileSelector(path, allow_not_found=True, recursive=recursive)
                )
                for chunk in batched(map(to_entry, children), _ENTRY_BATCH_SIZE):
                    yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)
            elif (info := filesystem.get_file_info(path)).is_file:
                file_entries.append(to_entry(info))
        yield pa.RecordBatch.from_pylist(file_entries, _ENTRY_SCHEMA)
