"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text: every byte shifts the hash left and adds a random value, so it depends
only on the last 32 bytes. A chunk boundary is placed at each word end whose hash is the minimum in some sliding window
of ``window`` word ends. Boundaries therefore depend on local content and are unaffected by insertions elsewhere. Unlike
a bit mask, this rule also bounds the chunk size, so all copies of a duplicate passage are chunked identically, except
for the first 32 bytes and fewer than ``window`` words at either end. Chunks are matched by a 128-bit digest, and
sufficiently long runs of duplicate chunks are merged into passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_doc_key_and_text,
    low_footprint_conf,
    map_batches,
    split_batches,
)
from feedwright.llm.spans import (
    GOLDEN_RATIO,
    WORD_BYTE_CLASSES,
    TextBatch,
    splitmix64,
    counts_to_group_ids,
    concat_ranges,
    find_run_starts,
)
from feedwright.operators.joins import join_on
from feedwright.storage.scratch import materialize

_GEAR_WINDOW_BYTES = 32
_GEAR_TABLE = (
    splitmix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO) >> 32
).astype(np.uint32)
_BATCHES_PER_COMBINE = 64
_CHUNK_SCHEMA = "doc_id long, text_hash long, start int, bytes int, words int, digest long, check long, role byte"
# A chunk's role after the map-side combine: no local duplicates, first of several occurrences, or a later occurrence.
_ALONE, _FIRST, _LATER = range(3)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks have at most ``window`` words, and half as many on average. Passages have at least ``min_words`` words.

    The defaults detect every duplicate passage of over 50 words, unless its first 32 bytes contain ten of those words.
    """

    window: int = 12
    min_words: int = 20


def find_duplicate_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per document with duplicate passages: ``doc_id``, ``text_hash``, ``repeated`` and ``removable``.

    The last two are arrays of UTF-8 byte ranges (``start``, ``end``). ``repeated`` lists passages that also occur
    elsewhere, in the same or another document. ``removable`` lists those with an earlier occurrence, ordered by ID
    (nulls last), text hash and offset. Rows with the same ID and text count as one document, not as duplicates.
    """
    role = F.col("role")
    position = F.struct(F.col("doc_id").isNull(), *DOC_KEY_COLUMNS, "start")
    chunks = map_batches(
        select_doc_key_and_text(docs),
        lambda batches: _chunk_partition(batches, config.window),
        _CHUNK_SCHEMA,
    )
    # Tasks already flagged and re-keyed local duplicates, so a digest occurs at most once per 16 MB of text, limiting skew.
    digest_window = Window.partitionBy("digest", "check")
    first_position = F.min(position).over(digest_window)
    last_position = F.max(position).over(digest_window)
    duplicate_chunks = chunks.select(
        *DOC_KEY_COLUMNS,
        F.struct(
            "start",
            (F.col("start") + F.col("bytes")).alias("end"),
            "words",
            ((role == _LATER) | (position > first_position)).alias("is_later"),
        ).alias("chunk"),
        ((role != _ALONE) | (first_position < last_position)).alias("is_repeated"),
    ).where("is_repeated")
    chunks_by_doc = (
        duplicate_chunks.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("chunk")).alias("all"))
    )
    chunks_by_doc = chunks_by_doc.withColumn(
        "later", F.filter("all", lambda chunk: chunk["is_later"])
    )
    passages = chunks_by_doc.select(
        *DOC_KEY_COLUMNS,
        _merge_chunks_into_passages(F.col("all"), config.min_words).alias("repeated"),
        _merge_chunks_into_passages(F.col("later"), config.min_words).alias(
            "removable"
        ),
    )
    with low_footprint_conf(docs.sparkSession):
        return materialize(passages).where(F.size("repeated") > 0)


def remove_duplicate_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence of each. Returns one row per input row.

    The other output columns are ``doc_id``, ``has_repeat``, ``repeated_bytes`` (including first occurrences),
    ``removed_bytes`` and the ``removed`` byte ranges. Null and empty texts are unchanged, and an empty input
    produces an empty output.
    """
    joined_df = join_on(
        select_doc_key_and_text(docs),
        find_duplicate_passages(docs, config),
        DOC_KEY_COLUMNS,
        "left",
        null_safe=True,
    )
    repeated, removed = (
        F.coalesce(name, F.array()) for name in ("repeated", "removable")
    )
    return joined_df.select(
        "doc_id",
        (F.size(repeated) > 0).alias("has_repeat"),
        _total_bytes(repeated).alias("repeated_bytes"),
        _total_bytes(removed).alias("removed_bytes"),
        removed.alias("removed"),
        F.when(F.size(removed) > 0, _remove_passages(F.col("text"), removed))
        .otherwise(F.col("text"))
        .alias("text"),
    )


def chunk_texts(text_batch: TextBatch, window: int) -> dict[str, np.ndarray]:
    """Chunk all texts in order, returning each chunk's ``text`` index, ``start`` offset, ``bytes``, ``words`` and digest."""
    rolling_hashes = _GEAR_TABLE.take(text_batch.data)
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    ends = _find_candidate_boundaries(text_batch, rolling_hashes)
    text_ids = counts_to_group_ids(
        np.diff(np.searchsorted(ends, text_batch.offsets, side="right"))
    )
    text_offsets = text_batch.offsets[text_ids]
    hashes = rolling_hashes[ends - 1]
    # Near the start of a text, subtract the preceding texts' contribution to the rolling hash.
    near_start = np.flatnonzero(
        (ends - text_offsets < _GEAR_WINDOW_BYTES) & (text_offsets > 0)
    )
    hashes[near_start] -= rolling_hashes[text_offsets[near_start] - 1] << (
        ends - text_offsets
    )[near_start].astype(np.uint32)

    is_boundary = np.diff(text_ids, append=-1) != 0
    if len(ends) >= window:
        window_starts = np.flatnonzero(
            text_ids[: len(text_ids) - window + 1] == text_ids[window - 1 :]
        )
        is_boundary[
            window_starts
            + sliding_window_view(hashes, window).argmin(axis=1)[window_starts]
        ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_ids = text_ids[boundaries]
    text_offsets = text_offsets[boundaries]
    ends = ends[boundaries]
    starts = np.maximum(np.concatenate([[0], ends])[:-1], text_offsets)
    # Mix the rolling hash into the digest so a chunk of one or two words only matches if the preceding bytes match too.
    context_hashes = splitmix64(hashes[boundaries].astype(np.uint64))
    return {
        "text": text_ids,
        "start": (starts - text_offsets).astype(np.int32),
        "bytes": (ends - starts).astype(np.int32),
        "words": np.diff(boundaries, prepend=-1).astype(np.int32),
        "digest": (text_batch.hashes(starts, ends) ^ context_hashes).view(np.int64),
        "check": text_batch.hashes(starts, ends, seed=1).view(np.int64),
    }


def _find_candidate_boundaries(
    text_batch: TextBatch, rolling_hashes: np.ndarray
) -> np.ndarray:
    """Return word end offsets. Long runs without spaces are also split into words, about every four characters."""
    starts, ends, _ = text_batch.tokens(WORD_BYTE_CLASSES)
    is_long = ends - starts > _GEAR_WINDOW_BYTES
    split_offsets = concat_ranges(
        starts[is_long] + _GEAR_WINDOW_BYTES,
        (ends - starts)[is_long] - _GEAR_WINDOW_BYTES,
    )
    split_offsets = split_offsets[
        (text_batch.data[split_offsets] & 0xC0 != 0x80)
        & (rolling_hashes[split_offsets - 1] >> 16 & 3 == 0)
    ]
    return np.sort(np.concatenate([ends, split_offsets]), kind="stable")


def _chunk_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunks = chunk_texts(TextBatch(batch["text"]), window)
        doc_keys = batch.select(DOC_KEY_COLUMNS).take(chunks.pop("text"))
        return pa.record_batch(
            {**dict(zip(DOC_KEY_COLUMNS, doc_keys.columns)), **chunks}
        )

    for batch_group in batched(
        map(chunk_batch, split_batches(batches)), _BATCHES_PER_COMBINE
    ):
        yield from _mark_duplicate_chunks(
            pa.Table.from_batches(batch_group)
        ).to_batches(1 << 16)


def _mark_duplicate_chunks(chunks: pa.Table) -> pa.Table:
    """Add each chunk's ``role``. Later occurrences need no further matching, so they are re-keyed to avoid shuffle skew."""
    sort_keys = [
        (name, "ascending") for name in ("digest", "check", *DOC_KEY_COLUMNS, "start")
    ]
    chunks = chunks.combine_chunks().sort_by(sort_keys)
    digest, check, *position = (
        chunks[name].fill_null(0).to_numpy() for name, _ in sort_keys
    )
    chunks = chunks.take(
        distinct_indices := find_run_starts(
            digest, check, *position, chunks["doc_id"].is_null().to_numpy()
        )
    )
    digest = digest[distinct_indices]
    check = check[distinct_indices]
    first_indices = find_run_starts(digest, check)
    role = np.full(len(chunks), _LATER, np.int8)
    role[first_indices] = np.where(
        np.diff(first_indices, append=len(chunks)) > 1, _FIRST, _ALONE
    )
    is_later = role == _LATER
    digest[is_later], check[is_later] = (
        position[0][distinct_indices][is_later],
        position[-1][distinct_indices][is_later],
    )
    columns = {name: chunks[name] for name in chunks.column_names}
    return pa.table({**columns, "digest": digest, "check": check, "role": role})


def _merge_chunks_into_passages(chunks: Column, min_words: int) -> Column:
    """Merge a document's chunks, sorted by start, into contiguous runs and keep those with at least ``min_words`` words."""
    ranges_type = "array<struct<start: int, end: int>>"

    def flush_run(acc: Column) -> Column:
        passage = F.struct(acc["start"].alias("start"), acc["end"].alias("end"))
        return F.when(
            acc["words"] >= min_words, F.array_append(acc["done"], passage)
        ).otherwise(acc["done"])

    def build_state(
        passages: Column, start: Column, end: Column, word_count: Column
    ) -> Column:
        return F.struct(
            passages.alias("done"),
            start.alias("start"),
            end.alias("end"),
            word_count.alias("words"),
        )

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        extended_run = build_state(
            acc["done"], acc["start"], chunk["end"], acc["words"] + chunk["words"]
        )
        new_run = build_state(
            flush_run(acc), chunk["start"], chunk["end"], chunk["words"]
        )
        return (
            F.when(chunk["start"] == acc["end"], extended_run)
            .when(chunk["start"] > acc["end"], new_run)
            .otherwise(acc)
        )

    return F.aggregate(
        chunks,
        build_state(F.array().cast(ranges_type), F.lit(0), F.lit(0), F.lit(0)),
        merge_chunk,
        flush_run,
    )


def _total_bytes(passages: Column) -> Column:
    return F.aggregate(
        passages,
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage["end"] - passage["start"],
    )


def _remove_passages(text: Column, passages: Column) -> Column:
    def extract_retained_segments(text_bytes: Column) -> Column:
        starts = F.array_prepend(passages["end"], 0)
        ends = F.array_append(passages["start"], F.length(text_bytes))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    # Bind the text to a lambda variable so it is cast to binary once, not once per segment.
    return F.array_join(
        F.transform(F.array(text.cast("binary")), extract_retained_segments)[0], ""
    )
