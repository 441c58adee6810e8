"""Word shingle sets for documents, and a prefilter for ruling out documents that have no near-duplicate.

Words are delimited by ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle size has one
shingle containing all its words, and a text with no words has none. Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedwright.llm.corpus import map_batches, map_texts, split_batches
from feedwright.llm.spans import (
    GOLDEN_RATIO,
    WORD_BYTE_CLASSES,
    TextBatch,
    to_list_array,
    grouped_value_counts,
    counts_to_offsets,
    flatten_list_array,
    group_sums,
    splitmix64,
    concat_ranges,
    find_run_starts,
)

_PIECES_COMBINED = 16
_MIN_BUCKETS = 512
_SHINGLES_PER_BUCKET = 2_000_000
_SHARED_SET_ID = 0


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of each text's distinct shingles and per-text offsets."""
    text_batch = TextBatch(pc.ascii_lower(texts))
    starts, ends, offsets = text_batch.tokens(WORD_BYTE_CLASSES)
    counts = np.diff(offsets)
    padded_offsets = counts_to_offsets(counts + shingle_size - 1)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], counts)] = text_batch.hashes(
        starts, ends
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO
            + word_hashes[position : position + len(window_hashes)]
        )
    counts = np.where(counts > 0, np.maximum(counts - shingle_size + 1, 1), 0)
    shingles, _, offsets = grouped_value_counts(
        splitmix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)]),
        counts_to_offsets(counts),
    )
    return shingles, offsets


def with_set_ids(df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``set_id`` and ``n_shingles``. Texts with the same shingle set share a ``set_id``."""

    def compute_columns(texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = compute_shingle_sets(texts, shingle_size)
        return [_compute_set_ids(shingles, offsets), np.diff(offsets)]

    return map_texts(df, compute_columns, "set_id long, n_shingles long")


def with_shingles(df: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``set_id`` and ``tokens``, an array of its shingle hashes."""

    def compute_columns(texts: pa.Array) -> list:
        shingles, offsets = compute_shingle_sets(texts, shingle_size)
        return [
            _compute_set_ids(shingles, offsets),
            to_list_array(shingles.view(np.int64), offsets),
        ]

    return map_texts(df, compute_columns, "set_id long, tokens array<long>")


def count_exclusive_shingles(
    docs: DataFrame, shingle_size: int, total_shingles: int
) -> DataFrame:
    """Return partial ``private`` counts whose sum per ``set_id`` is a lower bound on the shingles exclusive to that set.

    Most documents have too many exclusive shingles to have a near-duplicate, and a lower bound is enough to prove it.
    The count therefore covers only half of the hash space, identifies a shingle by its bucket plus 32 more bits, and
    shuffles shingles in packed arrays. These shortcuts can only undercount, which passes a document to the exact search.
    """
    n_buckets = max(math.ceil(total_shingles / _SHINGLES_PER_BUCKET), _MIN_BUCKETS)

    def sample_shingle_owners(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
        sampled = np.flatnonzero(shingles >> 32 & 1)
        return (
            shingles[sampled],
            np.repeat(_compute_set_ids(shingles, offsets), np.diff(offsets))[sampled],
        )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for samples in batched(
            map(sample_shingle_owners, split_batches(batches)), _PIECES_COMBINED
        ):
            shingles, set_ids = _reduce_shingle_owners(
                *map(np.concatenate, zip(*samples))
            )
            buckets = ((shingles >> 32) * n_buckets >> 32).view(np.int64)
            offsets = np.append(find_run_starts(buckets), len(buckets))
            packed = {
                "shingles": to_list_array(shingles.astype(np.int32), offsets),
                "sets": to_list_array(set_ids, offsets),
            }
            yield pa.record_batch({"bucket": buckets[offsets[:-1]], **packed})

    def count_exclusive_in_bucket(bucket: pa.Table) -> pa.Table:
        _, set_ids = _reduce_shingle_owners(
            flatten_list_array(bucket["shingles"])[0],
            flatten_list_array(bucket["sets"])[0],
        )
        return pa.table(
            list(np.unique(set_ids[set_ids != _SHARED_SET_ID], return_counts=True)),
            ["set_id", "private"],
        )

    bucketed_df = map_batches(
        docs.select("text"),
        bucket_shingles,
        "bucket long, shingles array<int>, sets array<long>",
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        count_exclusive_in_bucket, "set_id long, private long"
    )


def _compute_set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return group_sums(shingles, offsets).view(np.int64)


def _reduce_shingle_owners(
    shingles: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the ID of the set containing each, or ``_SHARED_SET_ID`` if several do.

    As a map-side combine, this ensures that even a very common shingle is shuffled only once per combined batch.
    """
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]
    run_starts = find_run_starts(shingles)
    owner_ids = set_ids[run_starts]
    conflicts = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (set_ids[1:] != set_ids[:-1])
    )
    owner_ids[np.searchsorted(run_starts, conflicts, side="right") - 1] = _SHARED_SET_ID
    return shingles[run_starts], owner_ids
