"""Jobs that ingest provider files into target tables, either end to end or one layer at a time."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedwright.definitions.datasets import Dataset
from feedwright.dispensing.tables import (
    CLOCK,
    read_branch_feed,
    create_ingest_lake,
    create_provider_drop,
    read_dataset,
    read_datasets,
)
from feedwright.operators.cleaning import union_batches_with_label
from feedwright.plans.ingest import IngestJob, ingest_datasets
from feedwright.sources.raw import RawRows
from feedwright.storage.tasks import run_concurrently


def ingest_all_datasets(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Ingest every enabled dataset from its definition, and return a summary of what each run picked up and loaded."""
    datasets = read_datasets(spark, data_dir)
    return ingest_datasets(
        create_ingest_lake(spark, data_dir, datasets),
        datasets,
        create_provider_drop(spark, data_dir),
        clock,
    )


def ingest_paired_feed(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Upsert the hub's pipe-delimited order files, each paired with a trigger file, into the order table."""
    return run_dataset(spark, data_dir, "hub_orders", clock).loaded_rows()


def ingest_gzip_feed(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Append the help desk's gzipped service events to their table, creating it on the first load."""
    return run_dataset(spark, data_dir, "service_events", clock).loaded_rows()


def ingest_tar_archives(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Append the shipments in the courier's tar archives to their table."""
    return run_dataset(spark, data_dir, "shipments", clock).loaded_rows()


def ingest_changed_objects(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Upsert the depots' new and modified stock counts into their table by site, product and lot."""
    return run_dataset(spark, data_dir, "stock_counts", clock).loaded_rows()


def ingest_workbooks(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Stage every new price-list workbook, and overwrite the price table with the last non-empty one."""
    return run_dataset(spark, data_dir, "price_lists", clock).loaded_rows()


def ingest_parquet_objects(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Upsert claims from the payer's new and modified Parquet files into their table by claim ID."""
    return run_dataset(spark, data_dir, "copay_claims", clock).loaded_rows()


def land_paired_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Copy the hub's new data files and their trigger files to the raw layer, and return their ledger entries."""
    return _land(
        spark, data_dir, [read_dataset(spark, data_dir, "hub_orders")], clock
    ).select(
        "record_id",
        "file_name",
        "feed_kind",
        "file_modified_at",
        "trigger_name",
        "trigger_modified_at",
        "run_number",
        "extract_begin",
        "extract_end",
        "raw_key",
        "trigger_raw_key",
        "landed_at",
    )


def land_new_and_changed_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Copy new and modified files of enabled, unpaired datasets to the raw layer, and list them with checksums."""
    datasets = [
        dataset
        for dataset in read_datasets(spark, data_dir)
        if dataset.enabled and not dataset.paired
    ]
    return _land(spark, data_dir, datasets, clock).select(
        "dataset",
        "file_name",
        "outcome",
        "file_modified_at",
        "kept_record_id",
        "raw_key",
        "size_bytes",
        "sha256",
    )


def ingest_catch_up(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Backfill the raw layer for missed SFTP runs, and return each file with the time window of its run.

    A data file whose trigger files all fall in other windows matches no run and has null window bounds.
    """
    datasets = [
        dataset
        for dataset in read_datasets(spark, data_dir)
        if dataset.enabled and dataset.source_kind == "SFTP"
    ]
    landed_df = _land(spark, data_dir, datasets, clock, IngestJob.catch_up)
    return landed_df.select("dataset", "file_name", "modified_at", "window.*")


def stage_pending_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Sequence, validate and stage each unstaged branch file in its own folder, and return a per-file summary."""
    job = _create_branch_ingest(spark, data_dir, clock, folder_per_file=True)
    return job.stage(even_loaded=True).drop("file_no", "rows_read")


def load_staged_files(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Load staged but unloaded branch files into the order table in sequence order. Unstaged files are skipped."""
    job = _create_branch_ingest(spark, data_dir, clock)
    job.restage()
    job.load()
    return job.loaded_rows()


def resume_stopped_ingest(
    spark: SparkSession, data_dir: str, clock: datetime = CLOCK
) -> DataFrame:
    """Resume an interrupted branch ingestion run using only its ledger state, and return the order table."""
    job = _create_branch_ingest(spark, data_dir, clock)
    job.resume()
    return job.loaded_rows()


def run_dataset(
    spark: SparkSession, data_dir: str, name: str, clock: datetime
) -> IngestJob:
    """Ingest one dataset into a new lake."""
    dataset = read_dataset(spark, data_dir, name)
    job = IngestJob(create_ingest_lake(spark, data_dir, [dataset]), dataset, clock)
    job.run(create_provider_drop(spark, data_dir))
    return job


def _create_branch_ingest(
    spark: SparkSession, data_dir: str, clock: datetime, folder_per_file: bool = False
) -> IngestJob:
    feed_df, dataset = read_branch_feed(spark, data_dir)
    lake = create_ingest_lake(spark, data_dir, [dataset])
    return IngestJob(
        lake, dataset, clock, raw=RawRows(feed_df), folder_per_file=folder_per_file
    )


def _land(
    spark: SparkSession,
    data_dir: str,
    datasets: list[Dataset],
    clock: datetime,
    land_fn: Callable = IngestJob.land,
) -> DataFrame:
    lake = create_ingest_lake(spark, data_dir, datasets)
    drop_zone = create_provider_drop(spark, data_dir)
    results = run_concurrently(
        spark,
        (
            partial(land_fn, IngestJob(lake, dataset, clock), drop_zone)
            for dataset in datasets
        ),
    )
    return union_batches_with_label(
        {dataset.dataset: result.files for dataset, result in zip(datasets, results)},
        "dataset",
    )
