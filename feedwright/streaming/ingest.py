"""Streaming jobs that stage incoming files and pair data files with their trigger files."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.definitions.datasets import Dataset
from feedwright.functions import names
from feedwright.functions.times import moment, seconds_between
from feedwright.operators import quality
from feedwright.sinks.staging import StagedBatch
from feedwright.sources.drops import TableDropZone
from feedwright.sources.readers import read_files
from feedwright.storage.files import resolve_filesystem
from feedwright.storage.scratch import checkpoint
from feedwright.streaming.progress import Batch, StreamConfig

PAIRS_SCHEMA = (
    "data_name string, trigger_name string, ready_at timestamp_ntz, wait_seconds bigint"
)


def watch_folder(
    spark: SparkSession, root: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Return a stream of new files under ``root``, as input for the staging, pairing and loading jobs.

    The stream holds file locations rather than content, so there is no file size limit. Files are picked up however
    old their modification time is. Spark's file source skips empty files, names that start with an underscore or a
    dot, and overwritten files; scheduled ingestion processes all of those.
    """
    stream_df = spark.readStream.load(
        root,
        "binaryFile",
        "path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=bytes_per_batch,
    )
    root_prefix = resolve_filesystem(root)[1].rstrip("/") + "/"
    modified_at_utc = F.timestamp_add(
        "MICROSECOND", F.unix_micros("modificationTime"), moment(datetime(1970, 1, 1))
    )
    return stream_df.select(
        F.substr("path", F.instr("path", root_prefix) + len(root_prefix)).alias(
            "file_path"
        ),
        modified_at_utc.alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.col("path").alias("location"),
    )


def stage_arriving_files(
    files: DataFrame, staged: StagedBatch, progress: StreamConfig
) -> StreamingQuery:
    """Validate each incoming data file once, appending valid rows to staging and invalid rows to quarantine.

    ``files`` is a stream of ``file_path``, ``modified_at``, ``size_bytes`` and ``file_bytes`` or ``location``.
    """
    dataset = staged.dataset

    def stage_batch(batch_df: DataFrame, batch: Batch) -> None:
        validated_df = checkpoint(
            quality.validate_rows(
                read_files(batch_df, dataset.file_format, dataset.column_defs), dataset
            )
        )
        if not batch.is_in(staged.quarantined):
            staged.quarantined.append(
                quality.get_quarantined_rows(validated_df), batch.mark
            )
        if not batch.is_in(staged.clean):
            staged.clean.append(
                quality.get_valid_rows(validated_df, dataset), batch.mark
            )

    return progress.for_each_batch(
        TableDropZone(files).data_files(dataset), stage_batch
    )


def pair_arriving_files(
    files: DataFrame, dataset: Dataset, folder: str, progress: StreamConfig
) -> StreamingQuery:
    """Join data and trigger files on file stem, appending each pair to a Parquet table once both have arrived.

    The join has no watermark: either file may be days late, and the state store holds only each file's name and time.
    """
    file_name = F.col("file_name")
    listing_df = TableDropZone(files).listing(dataset)

    def select_files(role: str, condition: Column) -> DataFrame:
        return listing_df.where(condition).select(
            names.stem(file_name).alias("stem"),
            file_name.alias(f"{role}_name"),
            F.col("modified_at").alias(f"{role}_at"),
        )

    pairs_df = (
        select_files("data", names.is_data_file(file_name))
        .join(select_files("trigger", names.is_trigger(file_name)), "stem")
        .select(
            "data_name",
            "trigger_name",
            F.greatest("data_at", "trigger_at").alias("ready_at"),
            seconds_between(F.col("data_at"), F.col("trigger_at"))
            .cast("bigint")
            .alias("wait_seconds"),
        )
    )
    return progress.start(
        files.sparkSession,
        pairs_df.writeStream.format("parquet").option("path", folder),
    )
