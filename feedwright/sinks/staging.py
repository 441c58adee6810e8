"""Staged batches: clean rows awaiting load, and the corresponding quarantined rows."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from feedwright.definitions.datasets import Dataset
from feedwright.operators.ordering import sort_evenly
from feedwright.storage.files import safe_join
from feedwright.storage.lake import Lake
from feedwright.storage.tables import Table
from feedwright.storage.tasks import run_concurrently


@dataclass(frozen=True)
class StagedBatch:
    """The data staged by one run for one dataset. Omit ``batch_id`` to start a new batch."""

    lake: Lake
    dataset: Dataset
    batch_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def clean(self) -> Table:
        return self._table(self.lake.stage, "rows")

    @property
    def files(self) -> Table:
        """The batch manifest: one row per file, with its stage key and row counts."""
        return self._table(self.lake.stage, "files")

    @property
    def quarantined(self) -> Table:
        return self._table(self.lake.quarantine, "rows")

    def write(
        self,
        clean_df: DataFrame,
        quarantined_df: DataFrame,
        folders: Sequence[str] = (),
    ) -> None:
        """Write the clean and quarantined rows as gzip Parquet, partitioned by the ``folders`` columns, if any."""
        outputs = ((self.clean, clean_df), (self.quarantined, quarantined_df))
        run_concurrently(
            self.lake.spark,
            (partial(store_rows, table, df, folders) for table, df in outputs),
        )

    def _table(self, root: str, name: str) -> Table:
        return Table(
            self.lake.spark,
            safe_join(root, f"{self.dataset.storage_prefix}/{self.batch_id}/{name}"),
        )


def store_rows(table: Table, rows: DataFrame, folders: Sequence[str] = ()) -> None:
    """Write a batch's clean or quarantined rows, partitioned by the ``folders`` columns, if any.

    Sorting keeps a small partition in a single file while spreading a large one across many tasks.
    """
    if folders:
        # Creating partition directories is slow, so use many tasks even when there are few rows.
        rows = sort_evenly(
            rows, folders, int(table.spark.conf.get("spark.sql.shuffle.partitions"))
        )
    table.replace(rows, partitionBy=list(folders) or None, compression="gzip")
