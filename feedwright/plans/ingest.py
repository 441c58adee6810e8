"""Incremental ingestion: from a provider's drop zone, through the raw layer and staging, into the target table.

Each step processes all pending files at once and then records its progress in the dataset's ledger, so a run can
stop at any point and the next one resumes from stored state. File order is carried in columns instead of a loop:
the result is the same as loading the files one at a time.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.definitions.datasets import Dataset, Field, delivered_name
from feedwright.functions.columns import column, quote_identifier
from feedwright.functions.times import moment
from feedwright.operators import ledger, loads, quality
from feedwright.operators.cleaning import union_batches
from feedwright.operators.joins import Lookup
from feedwright.operators.ledger import EMPTY_SOURCE, LANDED_HERE, is_loaded, is_staged
from feedwright.operators.pairing import assign_first_window, pair_with_triggers
from feedwright.plans.dataset_ledger import DatasetLedger
from feedwright.plans.loading import (
    create_like,
    merge,
    get_positional_fields,
    get_target_table,
    fill_identity_column,
)
from feedwright.sinks.landing import copy_to_raw
from feedwright.sinks.staging import StagedBatch
from feedwright.sources.drops import DropZone, list_files
from feedwright.sources.headers import find_header_problems
from feedwright.sources.inference import field_for, infer_fields
from feedwright.sources.raw import FILE_METADATA_COLUMNS, RawFiles, RawLayer
from feedwright.sources.triggers import parse_trigger_fields
from feedwright.storage.lake import Lake
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tables import as_schema, empty_dataframe
from feedwright.storage.tasks import run_concurrently

log = logging.getLogger(__name__)

STAGED_FILES_SCHEMA = """
    record_id string, file_name string, file_no bigint, sequence_number bigint, stage_key string,
    staged_at timestamp_ntz, loaded boolean, rows_read bigint, rows_staged bigint, rows_quarantined bigint
"""
_ROW_COUNT_COLUMNS = ("rows_read", "rows_staged", "rows_quarantined")
_FILE_COLUMNS = ["file_no", *FILE_METADATA_COLUMNS]
_SOURCE = "_source"
_ROW_ORDER = "_row_order"
_FILE_ORDER = "_file_order"


class InvalidDeliveryError(ValueError):
    """A file is unreadable or has an invalid header. It stays pending and is retried once it has been resent."""


class LandingResult(NamedTuple):
    """The files that a run copied and registered, and whether there were any."""

    files: DataFrame
    anything_new: bool


class IngestJob:
    """Ingests one dataset into a lake, using ``clock`` as the run timestamp.

    ``raw`` is where landed files are read from, by default the lake's raw folder. Staged batches are written as a
    few large files, unless ``folder_per_file`` is set to partition them by date and sequence number.
    """

    def __init__(
        self,
        lake: Lake,
        dataset: Dataset,
        clock: datetime,
        *,
        raw: RawLayer | None = None,
        folder_per_file: bool = False,
    ):
        self.lake = lake
        self.dataset = dataset
        self.clock = clock
        self.raw = raw or RawFiles(lake.raw)
        self.folder_per_file = folder_per_file
        self.ledger = DatasetLedger(lake, dataset)
        self.target = get_target_table(lake, dataset)
        self._applied_mark = f"applied:{dataset.storage_prefix.lower()}"

    def run(
        self, drop: DropZone, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Land, stage and load every file that is not loaded yet, and return the files that were staged.

        Pending files are processed even if nothing new has arrived. This is a no-op for a disabled dataset.
        """
        if not self.dataset.enabled:
            return empty_dataframe(self.lake.spark, STAGED_FILES_SCHEMA)
        self.land(drop, start, end, retry=True)
        return self.resume()

    def loaded_rows(self) -> DataFrame:
        """Return the target's rows, or an empty DataFrame with the declared schema if it does not exist yet."""
        if self.target.exists:
            return self.target.read()
        column_ddl = (
            f"{quote_identifier(field.col_name)} {field.spark_type}"
            for field in self.dataset.column_defs
        )
        return empty_dataframe(
            self.lake.spark, ", ".join([*column_ddl, loads.AUDIT_SCHEMA])
        )

    def land(
        self,
        drop: DropZone,
        start: datetime | None = None,
        end: datetime | None = None,
        *,
        retry: bool = False,
    ) -> LandingResult:
        """Copy the new and changed files to the raw layer, and register them as unstaged.

        The ledger determines what is new, so the time window is optional. With ``retry``, registered files that were
        never staged are copied again, in case they have been fixed.
        """
        return self._land(
            drop, self._counting(list_files(drop, self.dataset, start, end)), retry
        )

    def catch_up(self, drop: DropZone) -> LandingResult:
        """Backfill all missed scheduled runs in one pass, landing each file with the ``window`` of its run."""
        listing = list_files(drop, self.dataset)
        return self._land(
            drop,
            assign_first_window(listing, self.dataset.cadence, self.dataset.paired),
        )

    def register_listed(self, listing: DataFrame) -> LandingResult:
        """Register the new files of a listing without copying them, for a raw layer that is populated upstream."""
        self.acknowledge()
        files_to_land = ledger.select_files_to_land(
            self._counting(listing), self.ledger.entries(), self.dataset
        )
        return self._register(
            checkpoint(
                ledger.build_ledger_entries(files_to_land, self.dataset, self.clock)
            )
        )

    def stage(self, *, even_loaded: bool = False) -> DataFrame:
        """Sequence and validate the unstaged files, write staging and quarantine, and return the files.

        ``even_loaded`` also stages loaded files that have no stage key. They remain marked as loaded.
        """
        return self._stage(
            self.ledger.entries().where(~is_staged() & (~is_loaded() | even_loaded))
        )

    def restage(self) -> DataFrame:
        """Restage unloaded files whose staged rows are missing from this lake, keeping their sequence numbers.

        This is needed when a ledger has been migrated from elsewhere.
        """
        return self._stage(self._outlook().where(is_staged() & ~is_loaded()))

    def resume(self) -> DataFrame:
        """Stage files that are neither loaded nor staged in this lake, load everything, and return the files staged.

        An entry from a migrated ledger stays pending if its raw copy is missing.
        """
        self.acknowledge()
        staged_files = self._stage(self._outlook().where(~is_loaded()))
        self.load()
        return staged_files.withColumn("loaded", F.lit(True))

    def load(self) -> None:
        """Apply the staged files to the target in sequence order, and mark them as loaded."""
        self.apply()
        self.acknowledge()

    def apply(self) -> None:
        """Write the target and record the applied batch IDs in its commit metadata (first phase of ``load``)."""
        self.acknowledge()
        batches = self.ledger.open_batches()
        if not batches:
            return
        df, is_refresh_row = self._rows_to_load(batches)
        df = self._bound_to_target(df)
        schema = self.target.schema
        commit_metadata = {self._applied_mark: [batch.batch_id for batch in batches]}
        if self.dataset.load_mode != "upsert":
            write = (
                self.target.append if is_refresh_row is None else self.target.replace
            )
            write(
                fill_identity_column(self.target, loads.align_to_schema(df, schema)),
                commit_metadata,
            )
        elif is_refresh_row is None:
            merge(self.target, self._as_upsert(df), commit_metadata)
        else:
            refreshed_df = self._as_upsert(df.where(~is_refresh_row)).merged(
                loads.align_to_schema(df.where(is_refresh_row), schema)
            )
            self.target.replace(
                fill_identity_column(self.target, refreshed_df), commit_metadata
            )
        log.info("Loaded %d staged batches of %s", len(batches), self.dataset.dataset)

    def acknowledge(self) -> None:
        """Mark the files of batches committed to the target as loaded (second phase of ``load``).

        Every step calls this first, so a run interrupted between the two phases never loads a file twice.
        """
        applied_ids = self.target.mark(self._applied_mark, [])
        if applied_batches := [
            batch
            for batch in self.ledger.open_batches()
            if batch.batch_id in applied_ids
        ]:
            self.ledger.record_loaded(applied_batches)

    def _counting(self, listing: DataFrame) -> DataFrame:
        return pair_with_triggers(listing) if self.dataset.paired else listing

    def _land(
        self, drop: DropZone, listing: DataFrame, retry: bool = False
    ) -> LandingResult:
        self.acknowledge()
        files_to_land = ledger.select_files_to_land(
            listing.where(F.lit(self.dataset.enabled)),
            self._outlook(),
            self.dataset,
            retry,
        )
        entries = ledger.build_ledger_entries(
            files_to_land.drop("size_bytes"), self.dataset, self.clock
        )
        landed_files = copy_to_raw(
            entries, drop, self.dataset, self.lake.raw
        ).withColumn(LANDED_HERE, F.lit(True))
        if self.dataset.paired:
            landed_files = landed_files.withColumns(
                parse_trigger_fields(F.col("trigger_text"))
            )
        return self._register(landed_files)

    def _register(self, entries: DataFrame) -> LandingResult:
        if has_new_files := not entries.isEmpty():
            self.ledger.record_landed(entries)
        return LandingResult(entries, has_new_files)

    def _outlook(self) -> DataFrame:
        """Return the ledger entries as they will be once all batches staged in this lake are loaded."""
        return self.ledger.entries_after_loading(self.ledger.open_batches())

    def _stage(self, pending_files: DataFrame) -> DataFrame:
        available_files = self.raw.available(pending_files)
        if available_files.isEmpty():
            return empty_dataframe(self.lake.spark, STAGED_FILES_SCHEMA)
        last_sequence_number = self.ledger.last_sequence_number()
        files = Lookup(
            ledger.assign_sequence_numbers(
                available_files, self.dataset, last_sequence_number
            )
        )

        dataset = self._definition_for(files.rows)
        validated_df = checkpoint(
            quality.validate_rows(self.raw.rows(dataset, files), dataset, _FILE_COLUMNS)
        )
        batch = self._write_batch(validated_df, dataset, files)
        self.ledger.record_staged(batch, last_sequence_number)
        log.info(
            "Staged %d files of %s as batch %s",
            files.count,
            self.dataset.dataset,
            batch.batch_id,
        )
        return batch.files.read().select(as_schema(STAGED_FILES_SCHEMA).names)

    def _write_batch(
        self, validated_df: DataFrame, dataset: Dataset, files: Lookup
    ) -> StagedBatch:
        """Write the valid rows, the quarantined rows and the status of each file."""
        valid_df = _move_file_labels_last(
            quality.get_valid_rows(validated_df, dataset, _FILE_COLUMNS)
        )
        if self.target.exists:
            # Fail fast on a schema mismatch with the target, while a corrected file can still be re-ingested.
            self._bound(_restore_source_names(valid_df), self.target.schema)
        batch = StagedBatch(self.lake, self.dataset)
        batch.write(
            valid_df,
            _move_file_labels_last(quality.get_quarantined_rows(validated_df)),
            folders=("stage_date", "sequence_number") if self.folder_per_file else (),
        )

        is_empty = F.col("rows_read").isNull()
        status_columns = {
            "stage_key": F.when(is_empty, EMPTY_SOURCE).otherwise(F.col("stage_key")),
            "staged_at": moment(self.clock),
            "loaded": is_empty | is_loaded(),
        }
        files_with_counts = files.rows.join(
            quality.count_validation_results(validated_df, ["file_no"]),
            "file_no",
            "left",
        )
        batch.files.replace(
            files_with_counts.withColumns(status_columns).fillna(0, _ROW_COUNT_COLUMNS)
        )
        return batch

    def _definition_for(self, files: DataFrame) -> Dataset:
        """Return the dataset with column definitions resolved for these files, validating headers if configured."""
        dataset = self.dataset
        if not dataset.column_defs and self.target.exists:
            dataset = replace(
                dataset,
                column_defs=tuple(
                    map(field_for, get_positional_fields(self.target.schema))
                ),
            )
        elif not dataset.column_defs:
            # A placeholder field is safe: files without a header either have no rows or fail on read.
            fields = infer_fields(self.raw.located(files), dataset.file_format) or (
                Field("unnamed"),
            )
            dataset = replace(dataset, column_defs=fields)
        if dataset.check_headers and (
            invalid_file := find_header_problems(
                self.raw.located(files), dataset
            ).first()
        ):
            raise InvalidDeliveryError(
                f"{invalid_file.file_name} fails the header check: {invalid_file.problem}"
            )
        return dataset

    def _bound(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Map the output of ``_restore_source_names`` to the target's column names and types."""
        internal_columns = [_SOURCE, _ROW_ORDER, _FILE_ORDER]
        if self.dataset.load_mode == "upsert":
            return loads.bind_by_name(df, schema, keep=internal_columns)
        return loads.bind_by_position(
            df, get_positional_fields(schema), keep=internal_columns
        )

    def _bound_to_target(self, df: DataFrame) -> DataFrame:
        """Map staged rows to the target schema, keeping the ordering columns. The first load creates the target."""
        schema = create_like(
            self.target, df.drop(_SOURCE, _ROW_ORDER, _FILE_ORDER).schema.fields
        ).schema
        return loads.with_audit_columns(
            self._bound(df, schema), self.clock, F.col(_SOURCE)
        ).drop(_SOURCE)

    def _as_upsert(self, df: DataFrame) -> loads.Upsert:
        key = loads.resolve_column_names(df.schema, self.dataset.key)
        return loads.Upsert.of_files(
            df, key, self.clock, file_order=_FILE_ORDER, row_order=_ROW_ORDER
        )

    def _rows_to_load(
        self, batches: Sequence[StagedBatch]
    ) -> tuple[DataFrame, Column | None]:
        """Return the staged rows to load, and a predicate matching those of the last full-refresh file, if any.

        Files before that one are skipped, as are files that were landed again after being staged.
        """
        file_order = F.struct("sequence_number", "file_no")
        is_full_refresh = ledger.replaces_target(self.dataset) & ~F.col("withdrawn")
        files = self.ledger.open_files()
        last_refresh, any_withdrawn = files.agg(
            F.max(F.when(is_full_refresh, file_order)), F.bool_or("withdrawn")
        ).first()

        df = union_batches(batch.clean.read() for batch in batches)
        if any_withdrawn:
            join_keys = ["sequence_number", "file_no"]
            df = Lookup(files.where("withdrawn").select(join_keys)).not_matching(
                df, join_keys
            )
            df = self._without_stray_columns(df)
        if last_refresh is None:
            return _restore_source_names(df), None
        lower_bound = F.struct(
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in last_refresh.asDict().items()
            )
        )
        in_range = (F.col("sequence_number") >= last_refresh.sequence_number) & (
            file_order >= lower_bound
        )
        return (
            _restore_source_names(df.where(in_range)),
            F.col(_FILE_ORDER) == lower_bound,
        )

    def _without_stray_columns(self, df: DataFrame) -> DataFrame:
        """Drop undeclared columns that were populated only by withdrawn Parquet files."""
        dataset = self.dataset
        if (
            dataset.file_format.file_type != "parquet"
            or dataset.transform_hook
            or not dataset.column_defs
        ):
            return df
        undeclared_columns = [
            name
            for name in quality.get_data_columns(df)
            if name not in dataset.working_names
        ]
        return df.drop(
            *(
                name
                for name in undeclared_columns
                if df.where(column(name).isNotNull()).isEmpty()
            )
        )


def ingest_datasets(
    lake: Lake,
    datasets: Iterable[Dataset],
    drop: DropZone,
    clock: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Ingest every enabled dataset, and return per-dataset file counts, row counts and target table size.

    Datasets that share a target run sequentially in name order; different targets run concurrently. A failed
    dataset keeps its files pending and does not block the others; all failures are raised at the end.
    """
    jobs_by_target: dict[str, list[IngestJob]] = defaultdict(list)
    for dataset in sorted(datasets, key=lambda dataset: dataset.dataset):
        job = IngestJob(lake, dataset, clock)
        jobs_by_target[job.target.path].append(job)

    staged_by_job: dict[IngestJob, DataFrame] = {}
    failures: list[Exception] = []

    def run_sequentially(jobs: Sequence[IngestJob]) -> None:
        for job in jobs:
            try:
                staged_by_job[job] = job.run(drop, start, end)
            except Exception as exc:
                exc.add_note(f"while ingesting {job.dataset.dataset}")
                failures.append(exc)

    run_concurrently(
        lake.spark,
        (partial(run_sequentially, jobs) for jobs in jobs_by_target.values()),
    )
    if failures:
        raise ExceptionGroup("Some datasets could not be ingested", failures)
    return _summarize_staged(staged_by_job)


def _move_file_labels_last(df: DataFrame) -> DataFrame:
    return df.select(
        *map(column, df.drop(*FILE_METADATA_COLUMNS).columns), *FILE_METADATA_COLUMNS
    )


def _restore_source_names(staged_df: DataFrame) -> DataFrame:
    """Restore the source column names, and keep the file name and load order in internal columns."""
    return staged_df.select(
        *(
            column(name).alias(delivered_name(name))
            for name in quality.get_data_columns(staged_df)
        ),
        F.col("file_name").alias(_SOURCE),
        F.col("row_no").alias(_ROW_ORDER),
        F.struct("sequence_number", "file_no").alias(_FILE_ORDER),
    )


def _summarize_staged(staged_by_job: dict[IngestJob, DataFrame]) -> DataFrame:
    metric_dfs = []
    for job, files in staged_by_job.items():
        dataset_name = F.lit(job.dataset.dataset).alias("dataset")
        is_empty = (F.col("rows_read") == 0).cast("int")
        target_df = job.target.read() if job.target.exists else files.limit(0)
        metric_dfs.append(
            files.select(
                dataset_name,
                F.lit(1).alias("files_taken"),
                is_empty.alias("empty_files"),
                *_ROW_COUNT_COLUMNS,
            )
        )
        metric_dfs.append(
            target_df.select(dataset_name, F.count("*").alias("target_rows"))
        )
    metrics = ("files_taken", "empty_files", *_ROW_COUNT_COLUMNS, "target_rows")
    totals = (F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics)
    return union_batches(metric_dfs).groupBy("dataset").agg(*totals).orderBy("dataset")
