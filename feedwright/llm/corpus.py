"""Shared utilities for corpus operators: document keys, joins and Arrow batch processing.

A corpus is a DataFrame with ``doc_id`` and ``text``. Operators select the columns they need before adding their own,
so extra input columns never cause name collisions. When results are grouped or joined back, the document key is the
ID plus a hash of the text. Rows with a null or duplicate ID are therefore still evaluated on their own text, and rows
with the same ID and text are treated as the same document.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright.functions.columns import all_of
from feedwright.session import changed_settings

DOC_KEY_COLUMNS = ("doc_id", "text_hash")
# Sub-batch size limits, which bound task memory and keep working arrays close to CPU cache size.
PIECE_BYTES, PIECE_ROWS = 1 << 18, 512
_MAX_BLOOM_FILTER_WORDS = 1 << 21
_LOW_FOOTPRINT_CONF = {
    # Delete shuffle files as soon as each query finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is copied several times, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that temporarily applies Spark settings to reduce disk and memory usage."""
    return changed_settings(spark, _LOW_FOOTPRINT_CONF)


def doc_key_exprs() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")}


def select_doc_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key columns and ``text``."""
    return docs.select(
        *(expr.alias(name) for name, expr in doc_key_exprs().items()), "text"
    )


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str,
    key: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join ``docs`` to per-document ``decisions`` with null-safe equality, dropping the join keys of ``decisions``.

    ``key`` maps each join key column in ``decisions`` to an expression over ``docs``. It defaults to the document key.
    """
    key = key or doc_key_exprs()
    internal_names = {name: internal_column_name(name) for name in key}
    join_condition = all_of(
        expr.eqNullSafe(F.col(internal_names[name])) for name, expr in key.items()
    )
    return docs.join(
        decisions.withColumnsRenamed(internal_names), join_condition, how
    ).drop(*internal_names.values())


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep rows whose key is in the materialized ``doc_keys``. A Bloom filter drops most others before the shuffle."""
    return join_decisions(
        _join_bloom_filter(docs, doc_keys, "left_semi"), doc_keys, "left_semi"
    )


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep rows whose key is not in the materialized ``doc_keys``. A Bloom filter lets most of them skip the shuffle."""
    candidates = _join_bloom_filter(docs, doc_keys, "left_semi")
    return _join_bloom_filter(docs, doc_keys, "left_anti").union(
        join_decisions(candidates, doc_keys, "left_anti")
    )


def internal_column_name(name: str) -> str:
    """Generate a unique column name that cannot collide with the caller's columns."""
    return f"_{name}_{uuid.uuid4().int}"


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = PIECE_BYTES,
    max_rows: int = PIECE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into sub-batches of bounded size. Texts are never split, so an oversized one gets its own sub-batch."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            byte_limit_stop = int(
                np.searchsorted(
                    cumulative_bytes,
                    (cumulative_bytes[start - 1] if start else 0) + max_bytes,
                    side="right",
                )
            )
            stop = min(max(byte_limit_stop, start + 1), start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` for a function with large temporary arrays, then release the memory, as workers are reused."""

    def run_with_system_pool(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The system pool shares its allocator with NumPy.
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from func(batches)
        finally:
            pa.set_memory_pool(default_pool)
            for pool in (default_pool, system_pool):
                pool.release_unused()

    return df.mapInArrow(run_with_system_pool, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Iterable], added_columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_columns_ddl``. For each column, ``func`` returns one value per text."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(added_columns_ddl)]
    ).toNullable()
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *func(batch["text"])],
                schema=arrow_schema,
            )

    return map_batches(df, transform_batches, schema)


def _join_bloom_filter(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to a broadcast Bloom filter of ``doc_keys``, whose bit array is at most 16 MB.

    Beyond tens of millions of documents the false positive rate climbs, leaving more rows for the exact join.
    """

    def compute_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (32, 40, 48)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return key_hash.bitwiseAND(_MAX_BLOOM_FILTER_WORDS - 1), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    word_col = internal_column_name("word")
    bits_col = internal_column_name("bits")
    word_index, mask = compute_index_and_mask(F.xxhash64(*DOC_KEY_COLUMNS))
    bloom_filter = doc_keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_index, mask = compute_index_and_mask(F.xxhash64(*doc_key_exprs().values()))
    return docs.join(
        F.broadcast(bloom_filter),
        (word_index == F.col(word_col)) & (mask.bitwiseAND(F.col(bits_col)) == mask),
        how,
    )
