"""An exact set-similarity self-join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are grouped, and the matrix records which tokens occur in each group. A set's overlap with the group's
token union is an upper bound on its overlap with any member, so groups below the required overlap are pruned. The
grouping affects only performance, never the result.

Aggregates are materialized before being joined back, since only then can Spark split skewed join partitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.components import compute_spanning_edges
from feedwright.llm.spans import flatten_list_array, counts_to_group_ids
from feedwright.storage.scratch import materialize

# Per-set overhead, in tokens, added when sizing blocks. This also bounds the number of sets in a block.
_TOKENS_PER_SET = 256
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TokenGroupJoin:
    """Self-join that matches sets whose Jaccard similarity is at least ``percent`` percent.

    Intermediate tables are written to ``folder``. Groups and their query sets are compared in blocks of about
    ``block_tokens`` tokens, so the work per task is bounded regardless of group size.
    """

    percent: int
    folder: str
    block_tokens: int = 200_000

    def links(self, sets_df: DataFrame) -> DataFrame:
        """Return each similar pair in ``sets_df`` (``set_id``, ``tokens``) once, with ``left`` < ``right``."""
        members_df = self._grouped(sets_df)
        pairs_df = self._open(
            self._qualifying(members_df),
            members_df.withColumn("node", F.col("set_id")),
            spanning=False,
        )
        ordered_df = pairs_df.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        return ordered_df.distinct()

    def connecting_links(self, sets_df: DataFrame) -> DataFrame:
        """Return ``left``, ``right`` edges that form the same connected components as ``links``.

        Members that match their group's leader are already connected. They are represented by the leader's node and
        not compared with each other, which avoids work quadratic in the group size.
        """
        members_df = self._grouped(sets_df)
        members_df = members_df.withColumn(
            "node",
            F.when(F.col("follows"), F.col("group_id")).otherwise(F.col("set_id")),
        )
        edges_df = self._open(
            self._qualifying(members_df, skip_own=F.col("follows")),
            members_df,
            spanning=True,
        )
        return edges_df.union(
            members_df.where("node <> set_id").select("node", "set_id")
        )

    def _needed(self) -> Column:
        """Return the minimum token overlap a set must have with any match."""
        return F.expr(f"cast((size * {self.percent}L + 99) div 100 AS int)")

    def _prefix(self) -> Column:
        """Return the prefix filter length: every match contains at least one of this many shared tokens."""
        return F.size("tokens") - self._needed() + 1

    def _ranked(self, sets_df: DataFrame) -> DataFrame:
        """Return each set's ``size``, its shared ``tokens`` (rarest first) and their ``counts``.

        Sets with too few shared tokens to match any other set are dropped.
        """
        tokens_df = sets_df.select(
            "set_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
        )
        shared_tokens_df = materialize(
            tokens_df.groupBy("token").count().where("count > 1"), self.folder
        )
        tokens_by_set = (
            tokens_df.join(shared_tokens_df, "token")
            .repartition("set_id")
            .groupBy("set_id", "size")
        )
        ranked_df = tokens_by_set.agg(
            F.sort_array(F.collect_list(F.struct("count", "token"))).alias("ranked")
        )
        ranked_df = ranked_df.selectExpr(
            "set_id", "size", "ranked.token AS tokens", "ranked.count AS counts"
        )
        return materialize(ranked_df.where(self._prefix() > 0), self.folder)

    def _grouped(self, sets_df: DataFrame) -> DataFrame:
        """Assign each set a ``group_id`` and a ``follows`` flag that is true if it matches its group's leader.

        The frequency of a set's last prefix token approximates its number of near-duplicates. Tokens of similar
        frequency are the ones those duplicates share, unlike rare edits and widespread boilerplate, so their minimum
        is an anchor common to the duplicates. An anchor's leader is the set with the lowest share of edits. Sets that
        match the leader form one group, and the anchor's remaining sets form another.
        """
        ranked_df = self._ranked(sets_df).withColumn(
            "typical", F.element_at("counts", self._prefix())
        )
        typical_count = F.col("typical")
        num_rare = F.size(F.filter("counts", lambda count: 2 * count <= typical_count))
        num_uncommon = F.size(
            F.filter("counts", lambda count: count <= 2 * typical_count)
        )
        ranked_df = ranked_df.withColumns({"rare": num_rare, "uncommon": num_uncommon})
        anchored_df = ranked_df.select(
            "set_id",
            "size",
            "tokens",
            F.expr("array_min(slice(tokens, rare + 1, uncommon - rare))").alias(
                "anchor"
            ),
            F.expr("(size - size(tokens) + rare) / size").alias("edited"),
            # Probing beyond the prefix tightens the bound, and is cheap as long as the tokens are not common.
            F.least(
                "uncommon", self._prefix() + F.expr("cast(size div 10 AS int)")
            ).alias("probes"),
        )
        anchored_df = materialize(anchored_df, self.folder)
        leader = F.min_by(
            F.struct("set_id", "size", "tokens"), F.struct("edited", "set_id")
        )
        with_leader_df = anchored_df.join(
            materialize(
                anchored_df.groupBy("anchor").agg(leader.alias("leader")), self.folder
            ),
            "anchor",
        )
        overlap = F.size(F.array_intersect("tokens", "leader.tokens")).cast("long")
        with_leader_df = with_leader_df.withColumn(
            "follows",
            _meets_jaccard_threshold(
                overlap, F.col("size").cast("long") + F.col("leader.size"), self.percent
            ),
        )
        group_id = (
            F.when(F.col("follows"), F.col("leader.set_id"))
            .otherwise(F.xxhash64("anchor"))
            .alias("group_id")
        )
        return materialize(
            with_leader_df.select(
                "set_id", "size", "tokens", "probes", "follows", group_id
            ),
            self.folder,
        )

    def _qualifying(
        self, members_df: DataFrame, skip_own: Column | bool = False
    ) -> DataFrame:
        """Return each ``set_id`` with the ``group_id`` and ``weight`` of every candidate group left after pruning.

        Similarity is symmetric, so a set only probes groups whose weight is at least that of its own group.
        """
        weighted_df = members_df.join(
            materialize(self._weights(members_df), self.folder), "group_id"
        )
        matrix_df = weighted_df.select(
            F.explode("tokens").alias("token"), "group_id", "weight"
        ).distinct()
        probes_df = weighted_df.select(
            "set_id",
            F.struct("weight", "group_id").alias("own"),
            F.lit(skip_own).alias("skip_own"),
            # The upper bound assumes that every unprobed token is in the group's union.
            (F.col("probes") - self._prefix() + 1).alias("needed"),
            F.explode(F.slice("tokens", 1, "probes")).alias("token"),
        )
        probed_group = F.struct("weight", "group_id")
        own_group = F.col("own")
        hits_df = probes_df.join(matrix_df, "token").where(
            (probed_group > own_group)
            | (probed_group == own_group) & ~F.col("skip_own")
        )
        candidates_df = (
            hits_df.groupBy("set_id", "needed", "group_id", "weight")
            .count()
            .where("count >= needed")
        )
        return materialize(
            candidates_df.select("set_id", "group_id", "weight"), self.folder
        )

    def _weights(self, sets_df: DataFrame) -> DataFrame:
        return sets_df.groupBy("group_id").agg(
            F.sum(F.col("size") + _TOKENS_PER_SET).alias("weight")
        )

    def _open(
        self, candidates_df: DataFrame, members_df: DataFrame, spanning: bool
    ) -> DataFrame:
        """Compare query sets with the members of their candidate groups, one pair of blocks per task."""
        members_df = members_df.select("set_id", "group_id", "node", "size", "tokens")
        queries_df = materialize(
            candidates_df.join(members_df.drop("group_id"), "set_id"), self.folder
        )
        block_counts_df = queries_df.groupBy("group_id").agg(
            F.ceil(F.sum(F.col("size") + _TOKENS_PER_SET) / self.block_tokens).alias(
                "asking_blocks"
            ),
            F.ceil(F.max("weight") / self.block_tokens).alias("member_blocks"),
        )
        block_counts_df = materialize(block_counts_df, self.folder)

        def assign_tiles(sets_df: DataFrame, side: str, other_side: str) -> DataFrame:
            return sets_df.join(block_counts_df, "group_id").select(
                *members_df.columns,
                F.lit(side == "asking").alias("is_asking"),
                F.pmod("set_id", f"{side}_blocks").alias(f"{side}_block"),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
                ).alias(f"{other_side}_block"),
            )

        def compare_tile(tile: pa.Table) -> pa.Table:
            pairs = _find_similar_nodes(tile, self.percent)
            return pa.table(
                list(compute_spanning_edges(*pairs) if spanning else pairs),
                ["left", "right"],
            )

        tiles_df = assign_tiles(queries_df, "asking", "member").unionByName(
            assign_tiles(members_df, "member", "asking")
        )
        return tiles_df.groupBy(
            "group_id", "asking_block", "member_block"
        ).applyInArrow(compare_tile, "left long, right long")


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    return (100 + percent) * overlap >= percent * size_sum


def _find_similar_nodes(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and member nodes of each similar pair, computing overlaps by matrix multiplication."""
    is_query, nodes, sizes = (
        tile[name].to_numpy() for name in ("is_asking", "node", "size")
    )
    tokens, offsets = flatten_list_array(tile["tokens"])
    row_ids = counts_to_group_ids(np.diff(offsets))
    on_both_sides = np.isin(
        tokens, np.intersect1d(tokens[is_query[row_ids]], tokens[~is_query[row_ids]])
    )
    row_ids, (unique_tokens, col_ids) = row_ids[on_both_sides], np.unique(
        tokens[on_both_sides], return_inverse=True
    )

    overlaps = np.zeros((is_query.sum(), (~is_query).sum()), np.int64)
    for start in range(0, len(unique_tokens), _COLUMN_BATCH_SIZE):
        in_batch = (col_ids >= start) & (col_ids < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(tile), min(_COLUMN_BATCH_SIZE, len(unique_tokens) - start)), np.float32
        )
        incidence[row_ids[in_batch], col_ids[in_batch] - start] = 1
        overlaps += (incidence[is_query] @ incidence[~is_query].T).astype(np.int64)
    size_sums = np.add.outer(sizes[is_query], sizes[~is_query], dtype=np.int64)
    query_nodes = nodes[is_query]
    member_nodes = nodes[~is_query]
    left, right = np.nonzero(
        _meets_jaccard_threshold(overlaps, size_sums, percent)
        & np.not_equal.outer(query_nodes, member_nodes)
    )
    return query_nodes[left], member_nodes[right]
