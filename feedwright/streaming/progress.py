"""Checkpointing and micro-batch tracking for exactly-once table writes across restarts and replays."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwright.storage.files import open_source
from feedwright.storage.tables import Table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    By default the query processes all available data and stops. Set ``every`` to an interval such as ``"1 minute"``
    to keep it running. ``partitions`` is the number of state store partitions, which is fixed at the first start and
    defaults to the session's shuffle partition count.
    """

    folder: str
    every: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # There is no per-query option for shuffle partitions, but a query copies the session config when it starts.
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, self.partitions or original_partitions)
        try:
            return (
                writer.option("checkpointLocation", self.folder)
                .trigger(**trigger)
                .start()
            )
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, "Batch"], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, Batch(f"stream:{self._query_id()}", batch_id))

        return self.start(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def _query_id(self) -> str:
        """Return the query ID that scopes batch IDs. It survives moving the checkpoint, but not resetting it."""
        with open_source(f"{self.folder}/metadata") as metadata:
            return json.load(metadata)["id"]


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch. Spark may replay one after a failure, so tables record the last batch committed."""

    stream: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        return table.mark(self.stream, -1) >= self.number
