"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, a running sum assigns each document an interval whose length is its expected number of copies. The
intervals are shifted by a single random offset, and a document is sampled once for every integer in its interval. Its
copy count is therefore the expected value rounded up or down. Because documents are sorted by size, a source deviates
from its target by less than its longest document, whereas independent sampling would deviate far more.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.corpus import (
    join_decisions,
    low_footprint_conf,
    map_texts,
    internal_column_name,
)
from feedwright.llm.spans import WORD_BYTE_CLASSES, TextBatch
from feedwright.operators.joins import join_on
from feedwright.operators.ordering import sort_evenly
from feedwright.storage.scratch import materialize

Source = str | None
# Decimal sums are exact, so copy counts do not depend on partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and limits for a data mix.

    ``weigh`` receives the sources in code point order, null last, and returns their weights. A total of ``budget``
    times the corpus word count is allocated by these weights. Each source is capped at ``max_repeats`` times its own
    word count, and the excess is redistributed to the others. Sources are collected to the driver, so more than
    ``max_sources`` raises an error.
    """

    weigh: Callable[[Sequence[Source]], Sequence[float]]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0
    max_sources: int = 1_000_000

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source. If every source hits its cap, part of the budget stays unused."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        weights = dict(zip(sources, self.weigh(sources), strict=True))
        if min(weights.values(), default=0) < 0:
            raise ValueError("A source cannot have a negative weight")
        targets = dict.fromkeys(sources, 0.0)
        remaining_words = self.budget * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Start with the sources that hit their cap soonest, so their excess is redistributed to the rest.
        for source in sorted(
            filter(weights.get, sources),
            key=lambda source: sizes[source] / weights[source],
        ):
            targets[source] = min(
                remaining_words * weights[source] / remaining_weight,
                float(self.max_repeats * sizes[source]),
            )
            remaining_words = remaining_words - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies`` per document.

    Rows with the same ID and source (compared null-safely) form one document, and their sizes are summed. A null source
    is treated like any other. Null texts have zero words, and a source with no words contributes nothing. Size ties are
    broken by ID, so the plan is deterministic across runs and partitionings. Empty input produces an empty plan.
    """
    word_counts = map_texts(
        docs.select("doc_id", "source", "text"), _count_words, "words long"
    )
    with low_footprint_conf(docs.sparkSession):
        sizes = materialize(
            word_counts.groupBy("doc_id", "source").agg(F.sum("words").alias("size"))
        )
    sorted_sizes = sort_evenly(sizes, ["source", "size", "doc_id"]).withColumn(
        "slice", F.spark_partition_id()
    )
    with_quotas = join_on(
        materialize(sorted_sizes),
        F.broadcast(_compute_quotas(sizes, config)),
        ["source"],
        "inner",
        null_safe=True,
    )
    with_quotas = with_quotas.withColumn(
        "expected",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(_DECIMAL_TYPE),
    )

    offset = (
        F.pmod(F.xxhash64("source", F.lit(config.seed)), F.lit(10**9)) / 10**9
    ).cast(_DECIMAL_TYPE)
    start = (F.col("expected_before") + offset).cast("decimal(32, 12)")
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    return _with_prefix_sums(with_quotas).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its number of ``copies`` in ``plan``, keeping all columns."""
    copies_col = internal_column_name("copies")
    join_keys = {name: F.col(name) for name in ("doc_id", "source")}
    sampled = join_decisions(
        docs,
        plan.where("copies > 0").select(*join_keys, F.col("copies").alias(copies_col)),
        "inner",
        join_keys,
    )
    return sampled.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def _count_words(texts: pa.Array) -> list:
    token_offsets = TextBatch(texts).tokens(WORD_BYTE_CLASSES).firsts
    return [token_offsets[1:] - token_offsets[:-1]]


def _compute_quotas(sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = dict(
        sizes.groupBy("source")
        .agg(F.sum("size"))
        .limit(config.max_sources + 1)
        .collect()
    )
    if len(totals) > config.max_sources:
        raise ValueError(f"There are more than {config.max_sources} sources")
    targets = config.targets(totals)
    quotas = {
        "source": pa.array(list(targets), pa.string()),
        "source_size": pa.array([totals[source] for source in targets], pa.int64()),
        "target": pa.array(list(targets.values()), pa.float64()),
    }
    return sizes.sparkSession.createDataFrame(pa.table(quotas))


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add ``expected_before``, the exclusive prefix sum of ``expected`` within each source.

    A source can span many range partitions, and only one subtotal is carried across each partition boundary.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy("source").orderBy("slice").rowsBetween(*preceding_frame)
    )
    partition_offsets = (
        df.groupBy("source", "slice")
        .agg(F.sum("expected").alias("total"))
        .select(
            "source",
            "slice",
            F.sum("total")
            .over(preceding_partitions)
            .cast("decimal(30, 12)")
            .alias("carried"),
        )
        .dropna(subset="carried")
    )
    # Only a partition's first source can start in an earlier one, so at most one row per partition is broadcast.
    joined = join_on(
        df, F.broadcast(partition_offsets), ["source", "slice"], "left", null_safe=True
    )
    preceding_rows = (
        Window.partitionBy("source", "slice")
        .orderBy("size", "doc_id")
        .rowsBetween(*preceding_frame)
    )
    prefix_sum = F.coalesce("carried", F.lit(0)) + F.coalesce(
        F.sum("expected").over(preceding_rows), F.lit(0)
    )
    return joined.withColumn("expected_before", prefix_sum)
