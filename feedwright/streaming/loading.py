"""Incremental loading of a target table from a stream of files."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.definitions.datasets import Dataset, delivered_name
from feedwright.operators import loads, quality
from feedwright.plans.loading import create_like, merge, fill_identity_column
from feedwright.sources.drops import TableDropZone
from feedwright.sources.readers import read_files
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tables import Table
from feedwright.streaming.progress import Batch, StreamConfig

# Target column that records each row's source file and row number, for ordering updates. Null for non-streamed rows.
FEED_POSITION = "feed_position"

_FILE_ORDER_COLUMNS = ["file_modified_at", "file_name"]
_LATEST_FILE_KEY = "newest_file"


@dataclass(frozen=True)
class StreamingLoader:
    """Validates incoming files and loads their valid rows per micro-batch, using the dataset's load mode.

    Files may arrive out of order: a late-arriving older file never overwrites or replaces data from a newer one.
    Invalid rows go to ``quarantine``; omit it if another job stores them. ``now`` supplies the audit timestamps.
    """

    dataset: Dataset
    target: Table
    quarantine: Table | None = None
    now: Callable[[], datetime] = datetime.now

    def from_files(
        self, files_df: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Load a stream of ``file_path``, ``modified_at``, ``size_bytes`` and ``file_bytes``."""
        file_metadata = F.struct(
            F.col("modified_at").alias("file_modified_at"), "file_name"
        )

        def load_batch(batch_df: DataFrame, batch: Batch) -> None:
            parsed_df = read_files(
                batch_df, self.dataset.file_format, self.dataset.column_defs, "_file"
            )
            self._load(parsed_df.select("_file.*", "*").drop("_file"), batch)

        return stream_config.for_each_batch(
            TableDropZone(files_df)
            .data_files(self.dataset)
            .withColumn("_file", file_metadata),
            load_batch,
        )

    def from_rows(
        self, parsed_df: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Load a stream of complete files parsed into ``file_name``, ``modified_at``, ``row_no`` and data columns."""
        return stream_config.for_each_batch(
            parsed_df.withColumnRenamed("modified_at", "file_modified_at"), self._load
        )

    def _load(self, batch_df: DataFrame, batch: Batch) -> None:
        if batch.is_in(self.target):
            return
        validated_df = quality.validate_rows(
            batch_df, self.dataset, _FILE_ORDER_COLUMNS
        )
        load_time = self.now()
        if self.quarantine and not batch.is_in(self.quarantine):
            validated_df = checkpoint(validated_df)
            self.quarantine.append(
                quality.get_quarantined_rows(validated_df), batch.mark
            )

        valid_df = self._new_rows(validated_df, load_time)
        if self.dataset.load_mode == "append":
            self.target.append(self._as_stored(valid_df), batch.mark)
        elif self.dataset.load_mode == "upsert":
            key_columns = loads.resolve_column_names(valid_df.schema, self.dataset.key)
            upsert = loads.Upsert.of_batch(
                valid_df,
                key_columns,
                [FEED_POSITION],
                keep_order=True,
                clock=load_time,
                only_if=_is_newer,
            )
            merge(self.target, upsert, batch.mark)
        elif latest_file := validated_df.agg(
            F.max(F.struct(*_FILE_ORDER_COLUMNS))
        ).first()[0]:
            sort_key = [
                latest_file.file_modified_at.isoformat(timespec="microseconds"),
                latest_file.file_name,
            ]
            if sort_key > self.target.mark(_LATEST_FILE_KEY, []):
                latest_df = valid_df.where(
                    F.col("source_data") == latest_file.file_name
                )
                self.target.replace(
                    self._as_stored(latest_df),
                    {**batch.mark, _LATEST_FILE_KEY: sort_key},
                )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return fill_identity_column(
            self.target, loads.align_to_schema(df, self.target.schema)
        )

    def _new_rows(self, validated_df: DataFrame, clock: datetime) -> DataFrame:
        """Return the valid rows with the target's column names, types and audit columns. Create the target if needed."""
        valid_df = quality.get_valid_rows(
            validated_df, self.dataset, _FILE_ORDER_COLUMNS
        )
        valid_df = valid_df.withColumn(
            FEED_POSITION, F.struct(*_FILE_ORDER_COLUMNS, "row_no")
        ).drop(*_FILE_ORDER_COLUMNS, "row_no")
        valid_df = valid_df.toDF(*map(delivered_name, valid_df.columns))
        create_like(self.target, valid_df.schema.fields).add_column(
            valid_df.schema[FEED_POSITION]
        )
        source_file = F.col(FEED_POSITION)["file_name"]
        return loads.with_audit_columns(
            loads.bind_by_name(valid_df, self.target.schema), clock, source_file
        )


def _is_newer(new: Column) -> Column:
    return F.col(FEED_POSITION).isNull() | (new[FEED_POSITION] > F.col(FEED_POSITION))
