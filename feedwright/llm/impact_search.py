"""Exact top-k inner product search over an impact-ordered index (Anh and Moffat, 2006).

Each dimension has a posting list, split into segments of vectors whose components have the same quantized impact.
Queries are evaluated score-at-a-time: segments are added to accumulators in descending order of contribution. An upper
bound on the unread segments and the quantization error determines which vectors can still reach the k-th best exact
score. Once few candidates remain, they are rescored exactly and the remaining segments are skipped.

Vectors are hash-partitioned into shards and queries into blocks. Each task indexes one shard and runs one block of
queries against it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.spans import (
    flatten_list_array,
    counts_to_group_ids,
    places,
    find_run_starts,
)
from feedwright.storage.scratch import materialize

_IMPACT_LEVELS = 64
# Check for early termination after reading these fractions of the postings.
_ATTEMPTS = (0.3, 0.65, 0.75, 0.85, 1.0)
# Terminate once the remaining candidates are at most this fraction of the shard.
_RESCORE_FRACTION = 0.125


@dataclass(frozen=True)
class TileConfig:
    """Approximate number of vectors and queries per task."""

    shard_vectors: int = 16_384
    block_queries: int = 512


def quantize_embeddings(
    embeddings: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with each component ``x`` quantized to ``floor(scale * x)``.

    Rows are dropped if the ID or vector is null, or if any component is null or non-finite.
    """
    values = F.col(column).cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    valid_embeddings = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    quantized = F.transform(values, lambda x: F.floor(scale * x))
    return valid_embeddings.select(
        F.col("vec_id").cast("long"), quantized.alias("vector")
    )


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, config: TileConfig = TileConfig()
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` best vectors per query.

    Both inputs use the output schema of ``quantize_embeddings``. A query never matches its own ID, and ties go to the
    smaller ID. Rows are deduplicated by ID, keeping the greatest vector. Shorter vectors are zero-padded. If either
    input is empty, so is the result. The job fails if a vector's norm is large enough that a score could overflow
    64 bits.
    """
    vectors, queries = (
        materialize(_deduplicate_by_id(df)) for df in (vectors, queries)
    )
    num_shards = max(math.ceil(vectors.count() / config.shard_vectors), 1)
    num_blocks = max(math.ceil(queries.count() / config.block_queries), 1)
    tiled_vectors = vectors.withColumns(
        {
            "is_query": F.lit(False),
            "shard": _hash_bucket(num_shards),
            "block": _explode_buckets(num_blocks),
        }
    )
    tiled_queries = queries.withColumns(
        {
            "is_query": F.lit(True),
            "shard": _explode_buckets(num_shards),
            "block": _hash_bucket(num_blocks),
        }
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    num_partitions = min(
        4 * num_shards * num_blocks,
        16 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    tiles = (
        tiled_vectors.unionByName(tiled_queries)
        .repartition(num_partitions, "shard", "block")
        .groupBy("shard", "block")
    )
    shard_top_k = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class ImpactIndex:
    """Impact-ordered posting lists for one shard, with one vector per row of ``matrix``. Zeros are not indexed."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.step = max(math.ceil(np.abs(matrix).max(initial=0) / _IMPACT_LEVELS), 1)
        dimensions, rows = np.nonzero(matrix.T)
        levels = np.rint(matrix[rows, dimensions] / self.step).astype(np.int8)
        order = np.lexsort((levels, -np.abs(levels), dimensions))
        dimensions = dimensions[order]
        levels = levels[order]
        self.postings = rows[order]
        segment_starts = find_run_starts(dimensions, levels)
        self.dimensions, self.impacts = dimensions[segment_starts], levels[
            segment_starts
        ] * float(self.step)
        self.starts = np.append(segment_starts, len(order))
        self.sizes = np.diff(self.starts)
        self.first_segments = np.searchsorted(
            self.dimensions, np.arange(matrix.shape[1] + 1)
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the top ``k`` vectors, breaking ties by lowest row index."""
        candidates = self.possible_members(query, k)
        scores = self.matrix[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate row indices in ascending order, guaranteed to include the top ``k`` and all ties."""
        num_vectors = len(self.matrix)
        weights = np.abs(query).astype(np.float64)
        contributions = query[self.dimensions] * self.impacts
        order = np.argsort(-np.abs(contributions), kind="stable")[
            : np.count_nonzero(contributions)
        ]
        if num_vectors <= k or not len(order):
            return np.arange(num_vectors)
        cumulative_sizes = np.cumsum(self.sizes[order])
        accumulators = np.zeros(num_vectors)
        cursors = self.first_segments[:-1]
        for segments in np.split(
            order,
            np.searchsorted(
                cumulative_sizes, cumulative_sizes[-1] * np.array(_ATTEMPTS[:-1])
            ),
        ):
            # Each posting list is already in traversal order, so these segments form its next contiguous range.
            next_cursors = cursors + np.bincount(
                self.dimensions[segments], minlength=len(query)
            )
            accumulators += self._accumulate(
                np.sort(segments), cursors, next_cursors, contributions
            )
            cursors = next_cursors

            next_impacts = np.abs(self.impacts.take(cursors, mode="clip")) * (
                cursors < self.first_segments[1:]
            )
            error_bound = weights @ (next_impacts + self.step / 2) * (1 + 1e-9)
            top_rows = np.argpartition(accumulators, -k)[-k:]
            candidates = np.flatnonzero(
                accumulators + error_bound >= (self.matrix[top_rows] @ query).min()
            )
            if len(candidates) <= max(_RESCORE_FRACTION * num_vectors, k):
                break
        return candidates

    def _accumulate(
        self,
        segments: np.ndarray,
        begin: np.ndarray,
        end: np.ndarray,
        contributions: np.ndarray,
    ) -> np.ndarray:
        posting_ranges = zip(self.starts[begin].tolist(), self.starts[end].tolist())
        rows = np.concatenate(
            [self.postings[start:stop] for start, stop in posting_ranges]
        )
        return np.bincount(
            rows,
            np.repeat(contributions[segments], self.sizes[segments]),
            len(self.matrix),
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by([("is_query", "ascending"), ("vec_id", "ascending")])
    values, offsets = flatten_list_array(tile["vector"])
    lengths = np.diff(offsets)
    matrix = np.zeros((len(tile), lengths.max()), np.int64)
    matrix[counts_to_group_ids(lengths), places(lengths)] = values
    if np.square(matrix, dtype=np.float64).sum(axis=1).max() >= 2.0**62:
        raise OverflowError(
            "The vectors are too long for their inner products to fit 64 bits"
        )

    ids = tile["vec_id"].to_numpy()
    num_vectors = len(tile) - pc.sum(tile["is_query"]).as_py()
    index = ImpactIndex(matrix[:num_vectors])
    results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(ids[num_vectors:], matrix[num_vectors:]):
        rows, scores = index.search(query, k + 1)
        neighbors = np.flatnonzero(ids[rows] != query_id)[:k]
        results.append(
            np.stack(
                [
                    np.full(len(neighbors), query_id),
                    ids[rows[neighbors]],
                    scores[neighbors],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
