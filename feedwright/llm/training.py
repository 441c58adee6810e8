"""Size-limited sampling and optimization utilities for training classifiers."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import split_batches
from feedwright.storage.scratch import checkpoint


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the training data collected to the driver, regardless of corpus size. Texts are never truncated."""

    documents: int = 8_000
    text_bytes: int = 24 << 20


class TrainingSample(NamedTuple):
    """Training texts, in chunks of bounded size, and their labels."""

    texts: list[pa.Array]
    labels: np.ndarray


def get_document_labels(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and a binary ``label`` for each labelled document. Conflicting labels resolve to 1."""
    binary_labels_df = labels_df.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return (
        binary_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )


def draw_sample(
    docs_df: DataFrame, labels_df: DataFrame, sample_limit: SampleLimit, balanced: bool
) -> TrainingSample:
    """Sample the documents that have a ``label`` in ``labels_df``, deterministically across runs and partitionings.

    If ``balanced``, classes are drawn in roughly equal numbers, so rare classes are included in full.
    """
    sort_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)).cast("double")
    if balanced:
        labels_df = labels_df.join(labels_df.groupBy("label").count(), "label")
        sort_key = sort_key * F.col("count")
    sampled_df = (
        labels_df.select("doc_id", "label", sort_key.alias("turn"))
        .orderBy("turn", "label")
        .limit(sample_limit.documents)
    )
    examples_df = docs_df.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_df), "doc_id")
    examples_df = checkpoint(
        examples_df.groupBy("turn").agg(
            F.max(F.struct("text", "label")).alias("example")
        )
    )

    remaining_bytes = sample_limit.text_bytes
    selected_keys = []
    for key, num_bytes in sorted(
        examples_df.select("turn", F.octet_length("example.text")).collect()
    ):
        if num_bytes <= remaining_bytes:
            remaining_bytes -= num_bytes
            selected_keys.append(key)
    keys_df = docs_df.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected_keys, pa.float64())})
    )
    table = (
        examples_df.join(F.broadcast(keys_df), "turn")
        .select("turn", "example.*")
        .toArrow()
        .sort_by("turn")
    )
    texts = [
        batch["text"] for batch in split_batches(table.to_batches(), max_bytes=1 << 20)
    ]
    return TrainingSample(texts, table["label"].to_numpy())


def iter_minibatches(
    num_examples: int, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``num_steps`` batches of example indices, reshuffling for each epoch."""
    queue = np.zeros(0, np.int64)
    for _ in range(num_steps if num_examples else 0):
        if len(queue) < batch_size:
            queue = np.concatenate([queue, rng.permutation(num_examples)])
        batch = queue[:batch_size]
        queue = queue[batch_size:]
        yield batch


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer with decoupled weight ``decay`` (AdamW). Updates ``parameters`` in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, decay: float = 0.0
    ):
        self.parameters = parameters
        self.rate = rate
        self.decay = decay
        self.steps = 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, gradient, (first_moment, second_moment) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                + self.rate * self.decay * param
            )
