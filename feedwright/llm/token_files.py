"""Store token IDs in ORC files sorted by ``doc_id``.

Each task writes one shard, which covers a range of document IDs. ORC stores the token IDs with integer run-length
encoding, in stripes that can be read in parallel. The row index holds min/max ``doc_id`` statistics and a Bloom filter
for every row group, so a lookup reads one row group regardless of corpus size.

``documents/`` holds ``doc_id``, ``shard``, ``offset`` (token offset within the shard), ``n_tokens`` and ``ids``.
``shards/`` holds one row per shard with its ``first_token``. It is written last, so it also acts as a success marker.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_doc_key_and_text,
    low_footprint_conf,
    map_batches,
    split_batches,
)
from feedwright.llm.pretokens import PreTokenizer
from feedwright.llm.spans import to_list_array, counts_to_offsets, flatten_list_array
from feedwright.operators.ordering import sort_evenly
from feedwright.storage.scratch import materialize

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_CHECKSUMS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_SHARDS_SCHEMA = "shard int, n_documents long, n_tokens long, first_doc_id long, last_doc_id long, first_token long"
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. A stripe is the unit of read parallelism, and a row group is the unit of data skipping."""

    stripe_bytes: int = 32 << 20
    row_group_documents: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            # Rows hold thousands of tokens, so the writer must check the stripe size more often than by default.
            "orc.rows.between.memory.checks": self.row_group_documents,
            "orc.create.index": "true",
            "orc.row.index.stride": self.row_group_documents,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Read and write the token files at ``location``, which can be any path Spark can write to."""

    spark: SparkSession
    location: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_token_id: int,
        layout: OrcLayout = OrcLayout(),
    ) -> None:
        """Tokenize each text in full, append ``eos_token_id`` and write the result. Fails if the output already exists.

        Rows are not deduplicated, so documents repeated by a data mix stay repeated. A null or empty text is stored as
        just the EOS token. Null document IDs sort first, and ties are broken by text hash. Empty input writes no rows.
        """
        tokenizer = self.spark.sparkContext.broadcast(PreTokenizer(tokenizer_file))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in split_batches(batches, _CHUNK_BYTES):
                ids, offsets = tokenizer.value.encode(batch["text"])
                ids = np.insert(ids, offsets[1:], eos_token_id)
                offsets = offsets + np.arange(len(offsets))
                columns = [
                    batch["doc_id"],
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                    to_list_array(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
                tokens_written += len(ids)

        # Sort before encoding, since texts are smaller to shuffle than their token IDs.
        encoded_df = map_batches(
            sort_evenly(select_doc_key_and_text(docs), DOC_KEY_COLUMNS),
            encode_batches,
            _ENCODED_SCHEMA,
        )
        sharded_df = encoded_df.withColumn("shard", F.spark_partition_id())
        with low_footprint_conf(self.spark):
            sharded_df.write.options(**layout.options()).orc(self._path("documents"))
        self._summarize_shards().write.orc(self._path("shards"))

    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).orc(self._path("shards"))

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document."""
        # The shards table has only one row per write task, so it is small enough to broadcast.
        joined_df = self._documents().join(
            F.broadcast(self.shards().select("shard", "first_token")), "shard"
        )
        return joined_df.select(
            "doc_id",
            (F.col("first_token") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Read only the given documents. Predicate pushdown skips files, stripes and row groups that cannot match."""
        return self.read().where(F.col("doc_id").isin(list(doc_ids)))

    def checksums(self) -> DataFrame:
        """Like ``read``, but replace ``ids`` with ``ids_crc32``, the CRC-32 of the IDs as little-endian uint32 values."""
        with low_footprint_conf(self.spark):
            return materialize(
                map_batches(self.read(), _compute_checksums, _CHECKSUMS_SCHEMA)
            )

    def _path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(
            self._path("documents")
        )

    def _summarize_shards(self) -> DataFrame:
        agg_exprs = (
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
        table = (
            self._documents()
            .groupBy("shard")
            .agg(*agg_exprs)
            .toArrow()
            .sort_by("shard")
        )
        table = table.append_column(
            "first_token",
            pa.array(counts_to_offsets(table["n_tokens"].to_numpy())[:-1]),
        )
        return self.spark.createDataFrame(table, _SHARDS_SCHEMA).coalesce(1)


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = flatten_list_array(batch["ids"])
        ids = ids.astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
