"""Quality scoring with random-indexing word vectors and a small calibrated network.

Random indexing (Kanerva, Kristoferson and Holst, 2000) assigns every token a sparse random index vector and represents
the token as the sum of its neighbours' index vectors across the corpus. Partial sums can be merged, so all vectors are
built in one pass. Tokens are case-sensitive and include runs of symbols, since both are strong quality signals. A
document's word vectors are pooled into the input of a two-layer network, which is calibrated by temperature scaling.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import map_batches, map_texts, split_batches
from feedwright.llm.spans import (
    WORD_AND_SYMBOL_BYTE_CLASSES,
    TextBatch,
    to_list_array,
    flatten_list_array,
    counts_to_group_ids,
)
from feedwright.llm.training import (
    Adam,
    TrainingSample,
    SampleLimit,
    draw_sample,
    get_document_labels,
    iter_minibatches,
    sigmoid,
)

# Tokens are hashed into a fixed number of buckets, so the vectors take 8 MB regardless of vocabulary size.
_BUCKET_BITS, _DIMENSIONS, _NONZEROS = 15, 64, 4
_NUM_BUCKETS = 1 << _BUCKET_BITS
_LAGS = (1, 2, 3)
_TOKEN_BATCH_SIZE = 1 << 13
_HIDDEN, _STEPS, _BATCH, _FOLDS = 32, 800, 64, 4


@dataclass(frozen=True)
class QualityNetwork:
    """A fitted quality model: word vectors, feature standardization parameters, layer weights and temperature."""

    word_vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.mean) / self.scale)[1]

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            self.logits(_pool_features(texts, self.word_vectors)) / self.temperature
        )


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """For each token bucket, sum the index vectors of its left and right neighbours across all texts in ``docs``."""
    partial_sums_df = map_batches(
        docs.select("text"), _sum_context_vectors, "bucket long, sums array<long>"
    )
    sum_exprs = (F.sum(F.col("sums")[dimension]) for dimension in range(_DIMENSIONS))
    table = (
        partial_sums_df.groupBy("bucket")
        .agg(F.array(*sum_exprs).alias("sums"))
        .toArrow()
    )
    vectors = np.zeros((_NUM_BUCKETS, _DIMENSIONS), np.int64)
    vectors[table["bucket"].to_numpy()] = flatten_list_array(table["sums"])[0].reshape(
        -1, _DIMENSIONS
    )
    return vectors


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limit: SampleLimit = SampleLimit(),
) -> QualityNetwork:
    """Build word vectors from all texts, then fit the network on a sample of labelled texts capped by ``limit``.

    Null labels and labels with no matching document are ignored. With no training examples, every text scores 0.5.
    """
    context_vectors = build_context_vectors(docs)
    word_vectors = context_vectors / np.maximum(
        np.linalg.norm(context_vectors, axis=1, keepdims=True), 1
    )
    return _fit_calibrated_network(
        word_vectors.astype(np.float32),
        draw_sample(
            docs, get_document_labels(docs, labels, label_col), limit, balanced=False
        ),
    )


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of label 1, for each row of ``docs``.

    The score is computed from the full text and depends on nothing else. A null text is scored as empty.
    """
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [broadcast_network.value.score(texts)],
        "score double",
    )


def build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero dimensions of each bucket's index vector, one row per non-zero, and the sign of each row."""
    return np.random.default_rng(0).integers(
        _DIMENSIONS, size=(_NONZEROS, _NUM_BUCKETS)
    ), np.resize([1, -1], _NONZEROS)


def hash_tokens_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every token and per-text offsets."""
    text_batch = TextBatch(texts)
    starts, ends, offsets = text_batch.tokens(WORD_AND_SYMBOL_BYTE_CLASSES)
    return (text_batch.hashes(starts, ends) >> (64 - _BUCKET_BITS)).view(
        np.int64
    ), offsets


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    dimensions, signs = build_index_vectors()
    sums = np.zeros((_NUM_BUCKETS, _DIMENSIONS), np.int64)
    for batch in split_batches(batches):
        buckets, offsets = hash_tokens_to_buckets(batch["text"])
        bigram_starts = np.flatnonzero(
            np.diff(counts_to_group_ids(np.diff(offsets))) == 0
        )
        left = buckets[bigram_starts]
        right = buckets[bigram_starts + 1]
        row_starts = np.concatenate([left, right]) * _DIMENSIONS
        neighbours = np.concatenate([right, left])
        for dimension, sign in zip(dimensions, signs):
            np.add.at(sums.reshape(-1), row_starts + dimension[neighbours], sign)
    nonzero_buckets = np.flatnonzero(sums.any(axis=1))
    for bucket_chunk in np.array_split(nonzero_buckets, 8):
        chunk_sums = to_list_array(
            sums[bucket_chunk].ravel(), np.arange(len(bucket_chunk) + 1) * _DIMENSIONS
        )
        yield pa.record_batch({"bucket": bucket_chunk, "sums": chunk_sums})


def _pool_features(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Compute each text's mean word vector, its norm, word similarity at each lag, and ``1 / sqrt(token count)``."""
    buckets, offsets = hash_tokens_to_buckets(texts)
    sums = np.zeros((len(texts), _DIMENSIONS))
    similarities = np.zeros((len(texts), len(_LAGS)))
    for text_idx, (text_start, text_end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        for start in range(text_start, text_end, _TOKEN_BATCH_SIZE):
            vectors = word_vectors.take(
                buckets[start : min(start + _TOKEN_BATCH_SIZE + _LAGS[-1], text_end)],
                axis=0,
            )
            sums[text_idx] += vectors[:_TOKEN_BATCH_SIZE].sum(axis=0)
            for lag_idx, lag in enumerate(_LAGS):
                shifted = vectors[lag : _TOKEN_BATCH_SIZE + lag]
                similarities[text_idx, lag_idx] += np.vdot(
                    vectors[: len(shifted)], shifted
                )
    counts = np.maximum(np.diff(offsets), 1)[:, None]
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.hstack([sums, norms, similarities, np.sqrt(counts)]) / counts


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _fit_calibrated_network(
    word_vectors: np.ndarray, sample: TrainingSample
) -> QualityNetwork:
    """Train the network and fit its temperature on out-of-fold logits, since in-sample logits are overconfident."""
    features = np.vstack(
        [
            _pool_features(texts, word_vectors)
            for texts in [*sample.texts, pa.array([], pa.string())]
        ]
    )
    labels = sample.labels
    oof_logits = np.zeros(len(features))
    for fold in range(_FOLDS):
        held_out = np.arange(len(features)) % _FOLDS == fold
        oof_logits[held_out] = _train_network(
            word_vectors, features[~held_out], labels[~held_out]
        ).logits(features[held_out])
    return replace(
        _train_network(word_vectors, features, labels),
        temperature=fit_temperature(oof_logits, labels),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss. Label smoothing stops a perfect fit from driving it to 0."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    candidates = np.geomspace(0.1, 10, 81)
    scaled = logits / candidates[:, None]
    return float(
        candidates[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train_network(
    word_vectors: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> QualityNetwork:
    rng = np.random.default_rng(0)
    n_features = features.shape[1]
    mean = features.sum(axis=0) / max(len(features), 1)
    scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(features), 1) + 1e-6)
    # Downweight the mean vector so that its many dimensions together count as much as a few of the other features.
    scale[:_DIMENSIONS] *= 3
    inputs = (features - mean) / scale
    layers = (
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN)),
        np.zeros(_HIDDEN),
        np.zeros(_HIDDEN),
        np.zeros(1),
    )
    optimizer = Adam(layers, rate=0.01, decay=0.1)
    for batch in iter_minibatches(len(inputs), _BATCH, _STEPS, rng):
        hidden, logits = _forward(layers, inputs[batch])
        grad_logits = (sigmoid(logits) - labels[batch]) / len(batch)
        grad_hidden = np.outer(grad_logits, layers[2]) * (hidden > 0)
        optimizer.step(
            [
                inputs[batch].T @ grad_hidden,
                grad_hidden.sum(axis=0),
                grad_logits @ hidden,
                grad_logits.sum(),
            ]
        )
    return QualityNetwork(word_vectors, mean, scale, layers)
