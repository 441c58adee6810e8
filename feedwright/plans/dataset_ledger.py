"""Read and update a dataset's ledger table and track its staged batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from feedwright.definitions.datasets import Dataset
from feedwright.operators.cleaning import union_batches
from feedwright.operators.ledger import (
    LANDED_HERE,
    LEDGER_SCHEMA,
    belongs_to_dataset,
    is_loaded,
    is_staged,
)
from feedwright.operators.loads import align_to_schema
from feedwright.sinks.staging import StagedBatch
from feedwright.storage.lake import Lake
from feedwright.storage.tables import Table, empty_dataframe

# Table metadata keys: all staged batches, batches pending load, and the last assigned sequence number.
_BATCHES = "batches"
_OPEN_BATCHES = "open_batches"
_LAST_SEQUENCE = "last_sequence"
# A re-landed file keeps its record ID, so the sequence number is also needed to identify the staged version.
_STAGED_FILE_KEY = ["record_id", "sequence_number"]


@dataclass(frozen=True)
class DatasetLedger:
    """The ingestion ledger for one dataset. Each dataset has its own, so datasets can run concurrently.

    A batch is committed only once the ledger references it. Orphaned batches from failed runs are never read.
    """

    lake: Lake
    dataset: Dataset

    @property
    def table(self) -> Table:
        return self.lake.table(
            "ledgers", self.dataset.provider, *self.dataset.target_name
        )

    def entries(self) -> DataFrame:
        if not self.table.exists:
            return empty_dataframe(self.lake.spark, LEDGER_SCHEMA)
        return self.table.read().where(belongs_to_dataset(self.dataset))

    def entries_after_loading(self, batches: Sequence[StagedBatch]) -> DataFrame:
        """Return the ledger entries with the files in the given batches flagged as loaded."""
        if not batches:
            return self.entries()
        files_df = union_batches(batch.files.read() for batch in batches).select(
            *_STAGED_FILE_KEY, F.lit(True).alias("in_batch")
        )
        flagged_df = self.entries().join(files_df, _STAGED_FILE_KEY, "left")
        return flagged_df.withColumn("loaded", F.coalesce("in_batch", "loaded")).drop(
            "in_batch"
        )

    def batches(self) -> list[StagedBatch]:
        """Return all staged batches, oldest first."""
        return self._named_by(_BATCHES)

    def open_batches(self) -> list[StagedBatch]:
        """Return the staged batches that are not yet flagged as loaded."""
        return self._named_by(_OPEN_BATCHES)

    def open_files(self) -> DataFrame:
        """Return the non-empty files in the open batches, flagging those re-landed since staging as ``withdrawn``."""
        pending_df = (
            self.entries().where(is_staged() & ~is_loaded()).select(_STAGED_FILE_KEY)
        )
        files_df = union_batches(
            batch.files.read() for batch in self.open_batches()
        ).where(F.col("rows_read") > 0)
        flagged_df = files_df.join(
            pending_df.withColumn("withdrawn", F.lit(False)), _STAGED_FILE_KEY, "left"
        )
        return flagged_df.fillna({"withdrawn": True})

    def last_sequence_number(self) -> int:
        """Return the last assigned sequence number, preferring the high-water mark in the table metadata.

        A changed file loses its sequence number, so relying on the entries alone could reuse a number.
        """
        if (high_water_mark := self.table.mark(_LAST_SEQUENCE)) is not None:
            return high_water_mark
        return self.entries().agg(F.max("sequence_number")).first()[0] or 0

    def record_landed(self, entries_df: DataFrame) -> None:
        """Upsert entries by record ID, also replacing any unloaded entries with the same file name."""
        self.table.create(LEDGER_SCHEMA).add_column(
            StructField(LANDED_HERE, BooleanType())
        )
        new_keys_df = entries_df.select(
            F.col("file_name").alias("renewed_name"),
            F.col("record_id").alias("renewed_id"),
        )
        same_name = F.col("file_name") == F.col("renewed_name")
        same_record = F.col("record_id") == F.col("renewed_id")
        unchanged_df = self.entries().join(
            new_keys_df, same_name & (same_record | ~is_loaded()), "left_anti"
        )
        self.table.replace(
            unchanged_df.unionByName(align_to_schema(entries_df, unchanged_df.schema))
        )

    def record_staged(self, batch: StagedBatch, sequence_offset: int) -> None:
        """Upsert a written batch's entries into the ledger. The batch stays open if any of its files has rows."""
        staged_df = batch.files.read()
        max_sequence, has_rows = staged_df.agg(
            F.max("sequence_number"), F.max("rows_read") > 0
        ).first()
        metadata = {
            _BATCHES: [*self.table.mark(_BATCHES, []), batch.batch_id],
            _OPEN_BATCHES: self.table.mark(_OPEN_BATCHES, [])
            + ([batch.batch_id] if has_rows else []),
            _LAST_SEQUENCE: max(sequence_offset, max_sequence),
        }
        unchanged_df = self.entries().join(staged_df, "record_id", "left_anti")
        self.table.replace(
            unchanged_df.unionByName(staged_df.select(unchanged_df.columns)), metadata
        )

    def record_loaded(self, batches: Sequence[StagedBatch]) -> None:
        open_batch_ids = [
            batch.batch_id for batch in self.open_batches() if batch not in batches
        ]
        self.table.replace(
            self.entries_after_loading(batches), {_OPEN_BATCHES: open_batch_ids}
        )

    def _named_by(self, metadata_key: str) -> list[StagedBatch]:
        return [
            StagedBatch(self.lake, self.dataset, batch_id)
            for batch_id in self.table.mark(metadata_key, [])
        ]
