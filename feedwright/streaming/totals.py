"""Streaming aggregations persisted to tables. Late-arriving rows are always counted."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.definitions.datasets import Dataset
from feedwright.functions.columns import column
from feedwright.functions.times import hour_start
from feedwright.operators import quality
from feedwright.operators.joins import join_on
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tables import Table
from feedwright.streaming.progress import Batch, StreamConfig

_FILE_KEY_COLUMNS = ["hour_start", "file_name"]
_COUNT_COLUMNS = ("rows_received", "rows_clean", "rows_quarantined")
_FILE_COUNTS_SCHEMA = "hour_start timestamp_ntz, file_name string, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)
_SEEN_FINGERPRINTS_SCHEMA = (
    "hour_start timestamp_ntz, file_name string, fingerprint binary"
)


def upsert_streaming_totals(
    totals_df: DataFrame, key: Sequence[str], table: Table, progress: StreamConfig
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table`` by ``key``, rewriting only the affected ranges of ``key[0]``."""
    table.create(totals_df.schema)

    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        # Spark commits aggregation state only when the batch is consumed, so materialize it even on a replay.
        updates_df = checkpoint(updates_df)
        if not batch.is_in(table):
            drop_updated_keys = partial(
                join_on,
                right=updates_df.select(*key),
                on=key,
                how="left_anti",
                null_safe=True,
            )
            table.rewrite(
                key[0],
                updates_df,
                lambda stored: drop_updated_keys(stored).unionByName(updates_df),
                batch.mark,
            )

    return progress.for_each_batch(totals_df, upsert_batch, output_mode="update")


def monitor_quality(
    rows: DataFrame,
    dataset: Dataset,
    file_counts: Table,
    seen: Table,
    progress: StreamConfig,
) -> StreamingQuery:
    """Count received, clean and quarantined rows per file, even when a file spans micro-batches.

    To detect duplicates across batches, ``seen`` stores a fingerprint of every distinct row. Fingerprints never
    expire, so they are kept in a table rather than in streaming state: each batch reads only the hours it affects,
    and executors hold nothing between batches.
    """
    file_counts.create(_FILE_COUNTS_SCHEMA)
    seen.create(_SEEN_FINGERPRINTS_SCHEMA)
    fingerprint = F.unhex(
        F.sha2(F.to_json(F.array(*map(column, dataset.working_names))), 256)
    ).alias("fingerprint")

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        if batch.is_in(seen):
            return
        distinct_df = checkpoint(
            quality.validate_rows(
                batch_df.withColumn("hour_start", hour_start(F.col("modified_at"))),
                dataset,
                _FILE_KEY_COLUMNS,
            )
            .select(*_FILE_KEY_COLUMNS, fingerprint, "passed", "copies")
            .groupBy(*_FILE_KEY_COLUMNS, "fingerprint")
            .agg(F.bool_and("passed").alias("passed"), F.sum("copies").alias("copies"))
        )
        # Safe to collect: a year has fewer than 9,000 distinct hours, regardless of row count.
        hour_literals = [
            f"TIMESTAMP_NTZ '{hour}'"
            for (hour,) in distinct_df.select("hour_start").distinct().collect()
        ]
        if not hour_literals:
            return
        seen_df = seen.read().where(f"hour_start IN ({', '.join(hour_literals)})")
        flagged_df = distinct_df.join(
            seen_df.withColumn("is_repeat", F.lit(True)),
            [*_FILE_KEY_COLUMNS, "fingerprint"],
            "left",
        )
        is_new = F.col("is_repeat").isNull()
        # Commit the counts first: they can only be computed before this batch is added to ``seen``.
        if not batch.is_in(file_counts):
            increments_df = flagged_df.select(
                *_FILE_KEY_COLUMNS,
                F.col("copies").alias("rows_received"),
                (is_new & F.col("passed")).cast("bigint").alias("rows_clean"),
                (is_new & ~F.col("passed")).cast("bigint").alias("rows_quarantined"),
            )
            file_counts.rewrite(
                "hour_start",
                distinct_df,
                partial(_merge_counts, increments_df),
                batch.mark,
            )
        seen.append(
            flagged_df.where(is_new).select(*_FILE_KEY_COLUMNS, "fingerprint"),
            batch.mark,
        )

    return progress.for_each_batch(rows, update_counts)


def aggregate_hourly_health(file_counts: DataFrame) -> DataFrame:
    """Aggregate the per-file counts from ``monitor_quality`` by hour of file arrival."""
    received, clean, quarantined = map(F.sum, _COUNT_COLUMNS)
    return file_counts.groupBy("hour_start").agg(
        F.count("*").alias("file_count"),
        received.alias("rows_received"),
        (received - clean - quarantined).alias("rows_repeated"),
        clean.alias("rows_clean"),
        quarantined.alias("rows_quarantined"),
    )


def _merge_counts(added: DataFrame, stored: DataFrame) -> DataFrame:
    return (
        stored.unionByName(added)
        .groupBy(_FILE_KEY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
