"""Raw layer implementations that supply the rows of landed files to staging."""

import logging
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Dataset
from feedwright.functions.columns import column
from feedwright.operators.joins import Lookup
from feedwright.operators.ledger import LANDED_HERE
from feedwright.sources.readers import read_files
from feedwright.storage.files import get_file_size, safe_join
from feedwright.storage.scratch import checkpoint
from feedwright.storage.tasks import per_file_udf

log = logging.getLogger(__name__)

# File metadata on each staged row. Attached at read time, since joining many files later would shuffle the rows.
FILE_METADATA_COLUMNS = ("file_name", "stage_date", "sequence_number")


class RawLayer(Protocol):
    def available(self, entries_df: DataFrame) -> DataFrame:
        """Return the ledger entries whose file exists in this layer."""

    def located(self, entries_df: DataFrame) -> DataFrame:
        """Add a ``source`` column with the file location of each available entry."""

    def rows(self, dataset: Dataset, file_lookup: Lookup) -> DataFrame:
        """Read available, numbered entries into ``file_no``, ``FILE_METADATA_COLUMNS``, ``row_no`` and unvalidated fields."""


@dataclass(frozen=True)
class RawFiles:
    """Raw layer of byte-for-byte file copies, stored under ``root`` by raw key."""

    root: str

    def available(self, entries_df: DataFrame) -> DataFrame:
        """Return the entries that have a raw copy.

        Raises if the copy of a file landed by this lake is missing, as newer files would otherwise be loaded before it.
        """
        root = self.root
        file_size = per_file_udf(
            lambda key: get_file_size(safe_join(root, key)), pa.int64()
        )("raw_key")
        repartitioned_df = entries_df.repartition(
            entries_df.sparkSession.sparkContext.defaultParallelism, "record_id"
        )
        is_missing = F.col("size_bytes").isNull()
        is_lost = is_missing & (
            F.col(LANDED_HERE) if LANDED_HERE in entries_df.columns else F.lit(False)
        )
        with_size_df = checkpoint(repartitioned_df.withColumn("size_bytes", file_size))
        missing_count, lost_key = with_size_df.agg(
            F.count_if(is_missing), F.min(F.when(is_lost, F.col("raw_key")))
        ).first()
        if lost_key:
            raise FileNotFoundError(
                f"The raw copy {safe_join(root, lost_key)} is lost, and its file has not been loaded"
            )
        if missing_count:
            log.warning(
                "%d files that were registered elsewhere have no raw copy here and stay pending",
                missing_count,
            )
        return with_size_df.where(~is_missing)

    def located(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.withColumn(
            "source", F.concat(F.lit(safe_join(self.root, "")), "raw_key")
        )

    def rows(self, dataset: Dataset, file_lookup: Lookup) -> DataFrame:
        # Pass the metadata through the reader as a struct with a reserved name, so it cannot collide with a source column.
        files_df = self.located(file_lookup.rows).withColumn(
            "file_no", F.struct("file_no", *FILE_METADATA_COLUMNS)
        )
        df = read_files(files_df, dataset.file_format, dataset.column_defs, "file_no")
        return df.select("file_no.*", *map(column, df.drop("file_no").columns))


@dataclass(frozen=True)
class RawRows:
    """Raw layer backed by a table of rows parsed upstream: ``file_name``, ``row_no`` and the declared columns.

    A registered file that does not appear in the table is treated as empty.
    """

    table: DataFrame

    def listing(self) -> DataFrame:
        """List the files that have rows. Requires a ``modified_at`` column in the table."""
        return self.table.groupBy("file_name").agg(
            F.max("modified_at").alias("modified_at")
        )

    def available(self, entries_df: DataFrame) -> DataFrame:
        return entries_df

    def located(self, entries_df: DataFrame) -> DataFrame:
        raise ValueError(
            "Files that are split into fields already have no header to check or to learn from"
        )

    def rows(self, dataset: Dataset, file_lookup: Lookup) -> DataFrame:
        df = self.table.select(
            "file_name", "row_no", *map(column, dataset.working_names)
        )
        return file_lookup.attach(
            df,
            ["file_name"],
            "inner",
            columns=["file_no", "stage_date", "sequence_number"],
        )
