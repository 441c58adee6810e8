"""The file ledger, which tracks ingestion status with one entry per data file."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Dataset
from feedwright.functions import names
from feedwright.functions.columns import all_of, create_literal_df
from feedwright.functions.times import moment, truncate_to_seconds
from feedwright.operators.ordering import with_window_columns, with_row_number

LEDGER_SCHEMA = """
    record_id string, provider string, target_schema string, target_table string, feed_kind string,
    file_name string, file_modified_at timestamp_ntz, file_created_at timestamp_ntz,
    trigger_name string, trigger_modified_at timestamp_ntz, trigger_created_at timestamp_ntz,
    run_number bigint, extract_begin timestamp_ntz, extract_end timestamp_ntz,
    raw_key string, landed_at timestamp_ntz, trigger_raw_key string, trigger_landed_at timestamp_ntz,
    staged_at timestamp_ntz, stage_key string, sequence_number bigint, loaded boolean
"""
# Columns that identify an entry's dataset, compared case-insensitively.
OWNER_COLUMNS = ("provider", "target_schema", "target_table")
# Sentinel stage key for a file with no rows.
EMPTY_SOURCE = "Empty Source"
# Column that distinguishes files landed by this lake from those inherited from an imported ledger.
LANDED_HERE = "landed_here"


def belongs_to_dataset(dataset: Dataset) -> Column:
    return all_of(
        F.lower(name) == F.lower(F.lit(getattr(dataset, name)))
        for name in OWNER_COLUMNS
    )


def is_staged() -> Column:
    return F.col("stage_key").isNotNull()


def is_loaded() -> Column:
    return F.col("loaded").eqNullSafe(True)


def select_files_to_land(
    listing: DataFrame, ledger: DataFrame, dataset: Dataset, retry: bool = False
) -> DataFrame:
    """Return the listed files that need landing according to the ledger, with ``outcome`` and ``kept_record_id``.

    A file is ``new`` if no entry has its name. An S3 file is ``changed`` if no entry with its name has the same
    modification time, to the second; an overwritten SFTP file is not landed again. With ``retry``, a file that is
    registered but was never loaded is selected again as ``retried``.
    """
    by_name = ledger.groupBy("file_name").agg(
        F.min("record_id").alias("kept_record_id"),
        F.bool_or(is_loaded()).alias("was_loaded"),
    )
    joined = listing.join(by_name, "file_name", "left")
    if dataset.source_kind == "S3":
        version_key = ["file_name", "file_modified_at"]
        by_version = ledger.groupBy(*version_key).agg(
            F.bool_or(is_loaded()).alias("was_loaded")
        )
        joined = joined.drop("was_loaded").withColumn(
            "file_modified_at", truncate_to_seconds(F.col("modified_at"))
        )
        joined = joined.join(by_version, version_key, "left")
    outcome = (
        F.when(F.col("kept_record_id").isNull(), "new")
        .when(F.col("was_loaded").isNull(), "changed")
        .when(F.lit(retry) & ~F.col("was_loaded"), "retried")
    )
    classified = joined.select(
        *listing.columns, outcome.alias("outcome"), "kept_record_id"
    )
    return classified.where(F.col("outcome").isNotNull())


def raw_key(dataset: Dataset, file_name: Column, modified_at: Column) -> Column:
    """Return a file's raw layer key, derived from its name and modification time without a ledger lookup."""
    return names.build_dated_key(dataset.storage_prefix, modified_at, file_name)


def build_ledger_entries(
    files: DataFrame, dataset: Dataset, clock: datetime
) -> DataFrame:
    """Add the ledger columns that are known before a file is copied to the output of ``select_files_to_land``."""
    file_name = F.col("file_name")
    modified_at = truncate_to_seconds(F.col("modified_at"))
    new_record_id = F.sha2(
        F.concat(F.lit(f"{dataset.storage_prefix.lower()}/"), file_name), 256
    )
    entries = files.withColumns(
        {
            "record_id": F.coalesce("kept_record_id", new_record_id),
            **{name: F.lit(getattr(dataset, name)) for name in OWNER_COLUMNS},
            "file_modified_at": modified_at,
            "file_created_at": (
                moment(clock) if dataset.source_kind == "S3" else modified_at
            ),
            "raw_key": raw_key(dataset, file_name, F.col("modified_at")),
            "landed_at": moment(clock),
        }
    )
    if not dataset.paired:
        return entries.withColumns(
            dict.fromkeys(
                ("trigger_name", "trigger_raw_key"), F.lit(None).cast("string")
            )
        )
    trigger_modified_at = F.col("trigger_modified_at")
    return entries.withColumns(
        {
            "feed_kind": names.feed_kind(file_name),
            "trigger_modified_at": truncate_to_seconds(trigger_modified_at),
            "trigger_created_at": truncate_to_seconds(trigger_modified_at),
            "trigger_raw_key": raw_key(
                dataset, F.col("trigger_name"), trigger_modified_at
            ),
            "trigger_landed_at": moment(clock),
        }
    )


def assign_sequence_numbers(
    entries: DataFrame, dataset: Dataset, max_sequence: int
) -> DataFrame:
    """Assign each entry a stage key and a load sequence number, continuing from ``max_sequence``.

    Unstaged entries are ordered by modification time, run number and name. A previously staged entry keeps its
    number and key, or sorts first if it has no number. ``file_no`` identifies an entry within the batch.
    """
    keeps_sequence = is_staged() & F.col("sequence_number").isNotNull()
    sequence_number = F.when(keeps_sequence, F.col("sequence_number")).otherwise(
        F.col("file_no") + max_sequence
    )
    stage_date = F.coalesce("extract_end", "file_modified_at").cast("date")
    file_name = F.concat(
        F.lit(f"{dataset.target_table}_"),
        sequence_number.cast("string"),
        F.lit(".parquet"),
    )
    existing_key = F.nullif("stage_key", F.lit(EMPTY_SOURCE))
    stage_key = F.coalesce(
        existing_key,
        names.build_dated_key(dataset.storage_prefix, stage_date, file_name),
    )
    numbered = with_row_number(
        entries, "file_no", [keeps_sequence, ~is_staged(), *_arrival_order()]
    )
    return numbered.withColumns(
        {
            "sequence_number": sequence_number,
            "stage_date": stage_date,
            "stage_key": stage_key,
        }
    )


def replaces_target(dataset: Dataset) -> Column:
    """Return whether a file overwrites the whole target, due to the dataset's load mode or as a full refresh."""
    if dataset.load_mode == "replace":
        return F.lit(True)
    return F.lit(dataset.paired) & names.is_full_refresh(F.col("file_name"))


def build_load_queue(ledger: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return each dataset's unloaded entries with their queue position, ``queue_no``, and effective ``load_mode``."""

    def build_load_plan(dataset: Dataset) -> Column:
        mode = F.when(replaces_target(dataset), "replace").otherwise(dataset.load_mode)
        return F.when(
            belongs_to_dataset(dataset),
            F.struct(F.lit(dataset.dataset).alias("dataset"), mode.alias("load_mode")),
        )

    pending = ledger.where(~is_loaded()).select(
        "*", F.inline(F.array_compact(F.array(*map(build_load_plan, datasets))))
    )
    order_by = [
        ~is_staged(),
        F.when(is_staged(), F.col("sequence_number")).asc_nulls_last(),
        *_arrival_order(),
    ]
    queue = with_window_columns(pending, ["dataset"], order_by, number="queue_no")
    return queue.select(
        "dataset",
        "queue_no",
        "record_id",
        "file_name",
        is_staged().alias("staged"),
        "load_mode",
    )


def summarize_backlog(ledger: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return each dataset's counts of registered, pending and empty files, and its highest sequence number."""
    is_pending_load = is_staged() & ~is_loaded()
    metrics = {
        "registered_files": F.count("*"),
        "unstaged_files": F.count_if(~is_staged()),
        "unloaded_files": F.count_if(is_pending_load),
        "empty_files": F.count_if(F.col("stage_key") == EMPTY_SOURCE),
        "high_sequence": F.max("sequence_number"),
    }
    metrics_df = ledger.groupBy(
        *(F.lower(name).alias(name) for name in OWNER_COLUMNS)
    ).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.min(F.when(~is_staged() | is_pending_load, F.col("file_modified_at"))).alias(
            "oldest_pending_at"
        ),
    )
    dataset_structs = (
        F.struct(
            F.lit(dataset.dataset).alias("dataset"),
            *(
                F.lower(F.lit(getattr(dataset, name))).alias(name)
                for name in OWNER_COLUMNS
            ),
        )
        for dataset in datasets
    )
    datasets_df = create_literal_df(ledger.sparkSession, dataset_structs)
    return (
        datasets_df.join(metrics_df, list(OWNER_COLUMNS), "left")
        .drop(*OWNER_COLUMNS)
        .fillna(0, list(metrics))
    )


def find_run_gaps(ledger: DataFrame) -> DataFrame:
    """Return the gaps in each feed's extract run numbers, with the time range that each gap spans."""
    runs = (
        ledger.withColumn("feed_name", names.feed_name(F.col("file_name")))
        .dropna(subset=["feed_name", "run_number"])
        .groupBy("feed_name", "run_number")
        .agg(
            F.min("extract_begin").alias("extract_begin"),
            F.max("extract_end").alias("extract_end"),
        )
    )
    lag_columns = {"below": F.struct("run_number", "extract_end")}
    first_missing = F.col("below.run_number") + 1
    return (
        with_window_columns(runs, ["feed_name"], ["run_number"], previous=lag_columns)
        .where(first_missing < F.col("run_number"))
        .select(
            "feed_name",
            first_missing.alias("first_missing"),
            (F.col("run_number") - 1).alias("last_missing"),
            (F.col("run_number") - first_missing).alias("missing_runs"),
            F.col("below.extract_end").alias("covered_until"),
            F.col("extract_begin").alias("resumed_from"),
        )
    )


def _arrival_order() -> list[Column]:
    """Return the sort order for unstaged entries. For staged entries, it only breaks ties by record ID."""
    sort_keys = (
        F.when(~is_staged(), F.col(name))
        for name in ("file_modified_at", "run_number", "file_name")
    )
    return [*(sort_key.asc_nulls_last() for sort_key in sort_keys), F.col("record_id")]
