"""Toxicity scoring with a convolutional text classifier (Kim, 2014) and per-language thresholds.

A word's embedding is the sum of the embeddings of its hash and its prefix hashes, so inflected forms share
parameters. Filters of several widths are convolved over the whole text and max-pooled, so a single abusive phrase is
detected regardless of the length of the surrounding text.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    low_footprint_conf,
    map_texts,
    anti_join_documents,
)
from feedwright.llm.spans import (
    BARE_WORD_BYTE_CLASSES,
    TextBatch,
    grouped_value_counts,
    counts_to_offsets,
    concat_ranges,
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
from feedwright.operators.joins import Lookup
from feedwright.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.7
_STEM_BYTES = (4, 6)
_DIMENSIONS = 16
_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_PADDING = max(_WIDTHS) - 1
# For each window position and filter, whether the position is within the filter's width.
_FILTER_MASK = (
    np.arange(max(_WIDTHS))[:, None] < np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)
)[:, :, None]
_WINDOW_BATCH_SIZE = 1 << 13
_STEPS, _BATCH = 500, 32
# A hash gets an embedding if it is too frequent to identify individual texts, or is strongly associated with toxicity.
_COMMON_SHARE, _MIN_EVIDENCE = 0.05, 8.0


@dataclass(frozen=True)
class ToxicityNetwork:
    """Convolutional toxicity classifier.

    ``embeddings`` has one row per entry in ``hashes``, plus a final zero row for padding and out-of-vocabulary hashes.
    """

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        token_ids, offsets = self.lay_out(texts)
        pooled = np.zeros((len(self.filter_bias), len(texts)), np.float32)
        for start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            stop = min(start + _WINDOW_BATCH_SIZE, offsets[-1])
            text_start = np.searchsorted(offsets, start, side="right") - 1
            text_stop = np.searchsorted(offsets, stop)
            activations = self.convolve(
                self.embed(token_ids[:, start : stop + _PADDING])
            )
            max_activations = np.maximum.reduceat(
                activations,
                np.maximum(offsets[text_start:text_stop] - start, 0),
                axis=1,
            )
            pooled[:, text_start:text_stop] = np.maximum(
                pooled[:, text_start:text_stop],
                max_activations + self.filter_bias[:, None],
            )
        return sigmoid(self.output.astype(np.float64) @ pooled + self.output_bias)

    def lay_out(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' embedding indices, padded around each text, and the offset of each text's first window."""
        hash_arrays, word_offsets = _hash_words(texts)
        word_counts = np.diff(word_offsets)
        window_offsets = counts_to_offsets(word_counts + _PADDING)
        token_ids = np.full(
            (len(hash_arrays), window_offsets[-1] + _PADDING), -1, np.int32
        )
        token_ids[:, concat_ranges(window_offsets[:-1] + _PADDING, word_counts)] = [
            self.hashes.get_indexer(hashes) for hashes in hash_arrays
        ]
        return token_ids, window_offsets

    def embed(self, token_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(token_ids, axis=0).sum(axis=0)

    def convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return the activation of each filter at each window."""
        num_windows = len(vectors) - _PADDING
        return sum(
            weights @ vectors[position : position + num_windows].T
            for position, weights in enumerate(self.filters)
        )


def fit_toxicity_network(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    sample_limit: SampleLimit = SampleLimit(),
) -> ToxicityNetwork:
    """Train on a sample of the labelled documents, capped by ``sample_limit`` and as class-balanced as possible.

    Null labels and labels of missing documents are ignored. Without any toxic examples, no text scores as toxic.
    """
    return _train_network(
        draw_sample(
            docs_df,
            get_document_labels(docs_df, labels_df, label_col),
            sample_limit,
            balanced=True,
        )
    )


def score_toxicity(docs_df: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang`` and a ``score`` from 0 to 1 for each row of ``docs_df``.

    The score is computed from the full text and depends on nothing else. Null text is scored as an empty string.
    """
    broadcast_network = docs_df.sparkSession.sparkContext.broadcast(network)
    texts_df = docs_df.select(
        *(expr.alias(name) for name, expr in doc_key_exprs().items()), "lang", "text"
    )
    return map_texts(
        texts_df, lambda texts: [broadcast_network.value.score(texts)], "score double"
    )


def calibrate_thresholds(
    scores_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    min_examples: int = 10,
) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.01, that maximizes F1 over all its labelled documents.

    Ties go to the threshold closest to the default, then to the lower one. Languages with fewer than
    ``min_examples`` documents in either class are omitted.
    """
    is_toxic = F.col("label") == 1
    cutoff = F.col("cut")
    is_rejected = F.col("hundredths") >= cutoff
    histogram_df = (
        scores_df.join(get_document_labels(scores_df, labels_df, label_col), "doc_id")
        .groupBy("lang", "label", F.floor(100 * F.col("score")).alias("hundredths"))
        .count()
    )
    conditions = {
        "caught": is_toxic & is_rejected,
        "rejected": is_rejected,
        "toxic": is_toxic,
        "clean": ~is_toxic,
    }
    counts_df = (
        histogram_df.withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(99))))
        .groupBy("lang", "cut")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
        .where(F.least("toxic", "clean") >= max(min_examples, 1))
    )
    f1 = 2 * F.col("caught") / (F.col("rejected") + F.col("toxic"))
    sort_key = F.struct(f1, -F.abs(cutoff - round(100 * DEFAULT_THRESHOLD)), -cutoff)
    return counts_df.groupBy("lang").agg(
        (F.max_by(cutoff, sort_key) / 100).alias("threshold")
    )


def classify_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    sample_limit: SampleLimit = SampleLimit(),
) -> DataFrame:
    """Fit, score and calibrate, returning the ``score_toxicity`` columns plus ``threshold`` and ``rejected``.

    A null ``lang`` is treated as its own language, and languages with too few labels use the default threshold. A
    score equal to the threshold is rejected. Duplicate rows get the same result, and empty input gives empty output.
    """
    with low_footprint_conf(docs_df.sparkSession):
        scores_df = materialize(
            score_toxicity(
                docs_df,
                fit_toxicity_network(docs_df, labels_df, label_col, sample_limit),
            )
        )
    with_threshold_df = Lookup(
        calibrate_thresholds(scores_df, labels_df, label_col)
    ).attach(scores_df, ["lang"], null_safe=True)
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return with_threshold_df.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )


def drop_toxic(docs_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` that ``classify_toxicity`` did not reject, keeping all columns."""
    return anti_join_documents(
        docs_df,
        materialize(
            classified_df.where("rejected").select(*DOC_KEY_COLUMNS).distinct()
        ),
    )


def _hash_words(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word hashes and the prefix hashes of each length, along with the offset of each text's first word."""
    lowercase_batch = TextBatch(pc.utf8_lower(texts))
    starts, ends, offsets = lowercase_batch.tokens(BARE_WORD_BYTE_CLASSES)
    return [
        lowercase_batch.hashes(starts, ends),
        *(lowercase_batch.head_hashes(starts, ends, size) for size in _STEM_BYTES),
    ], offsets


def _build_vocabulary(sample: TrainingSample) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes to embed and each one's toxicity log odds ratio, or 0 if not clearly linked to toxic texts."""
    hash_stats = pd.DataFrame({"size": [], "sum": []}, index=pd.Index([], np.uint64))
    for texts, labels in zip(
        sample.texts, np.split(sample.labels, np.cumsum(list(map(len, sample.texts))))
    ):
        hash_arrays, offsets = _hash_words(texts)
        hashes, _, offsets = grouped_value_counts(
            np.column_stack(hash_arrays).ravel(), offsets * len(hash_arrays)
        )
        batch_stats = (
            pd.Series(np.repeat(labels, np.diff(offsets)))
            .groupby(hashes)
            .agg(["size", "sum"])
        )
        hash_stats = hash_stats.add(batch_stats, fill_value=0)
    texts = hash_stats["size"].to_numpy()
    toxic_counts = hash_stats["sum"].to_numpy()
    prior = (toxic_counts.sum() + 1) / (texts.sum() + 2)
    toxic_rate = np.clip(toxic_counts / texts, 1e-9, 1 - 1e-9)
    log_likelihood_ratio = toxic_counts * np.log(toxic_rate / prior) + (
        texts - toxic_counts
    ) * np.log((1 - toxic_rate) / (1 - prior))
    indicates_toxicity = (toxic_rate > prior) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    log_odds_ratio = np.log((toxic_counts + prior) / prior) - np.log(
        (texts - toxic_counts + 1 - prior) / (1 - prior)
    )
    in_vocabulary = indicates_toxicity | (
        texts - toxic_counts >= max(_COMMON_SHARE * len(sample.labels), 2)
    )
    return (
        hash_stats.index[in_vocabulary],
        (log_odds_ratio * indicates_toxicity)[in_vocabulary],
    )


def _train_network(sample: TrainingSample) -> ToxicityNetwork:
    rng = np.random.default_rng(0)
    num_filters = _FILTER_MASK.shape[1]
    hashes, log_odds_ratios = _build_vocabulary(sample)
    # Max pooling backpropagates only to a text's top window, so with random initialization a rare word would hardly
    # ever get a gradient. Initialize the first dimension from its log odds ratio and bias every filter towards it.
    embeddings = np.vstack(
        [rng.normal(0, 0.02, (len(hashes), _DIMENSIONS)), np.zeros(_DIMENSIONS)]
    )
    embeddings[:-1, 0] = log_odds_ratios / 2
    filters = rng.normal(0, 0.1, (max(_WIDTHS), num_filters, _DIMENSIONS))
    filters[:, :, 0] += 0.3
    initial_params = (
        embeddings,
        filters * _FILTER_MASK,
        np.zeros(num_filters),
        np.full(num_filters, 0.1),
        np.full(1, -2.0),
    )
    network = ToxicityNetwork(
        hashes, *(param.astype(np.float32) for param in initial_params)
    )

    examples = [
        example
        for chunk in sample.texts
        for example in _split_by_text(*network.lay_out(chunk))
    ]
    dense_optimizer = Adam(
        [network.filters, network.filter_bias, network.output, network.output_bias],
        rate=0.01,
        decay=0.05,
    )
    # Embeddings use a low learning rate, since there are enough of them to overfit a small sample.
    embedding_optimizer = Adam([network.embeddings], rate=0.001)
    for batch in iter_minibatches(len(examples), _BATCH, _STEPS, rng):
        grad_embeddings, *dense_grads = _compute_gradients(
            network, [examples[i] for i in batch], sample.labels[batch]
        )
        embedding_optimizer.step([grad_embeddings])
        dense_optimizer.step(dense_grads)
    return network


def _split_by_text(token_ids: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return np.split(token_ids, offsets[1:], axis=1)[:-1]


def _compute_gradients(
    network: ToxicityNetwork, examples: list[np.ndarray], labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean log loss with respect to each of the network's parameter arrays."""
    token_ids = np.pad(np.hstack(examples), ((0, 0), (0, _PADDING)), constant_values=-1)
    offsets = counts_to_offsets([example.shape[1] for example in examples])
    vectors = network.embed(token_ids)
    activations = network.convolve(vectors)
    max_indices = np.array(
        [
            start + activations[:, start:stop].argmax(axis=1)
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    pooled = np.maximum(
        np.take_along_axis(activations.T, max_indices, axis=0) + network.filter_bias, 0
    )

    grad_logits = (
        (sigmoid(pooled @ network.output + network.output_bias) - labels)
        / len(examples)
    ).astype(pooled.dtype)
    grad_pooled = np.outer(grad_logits, network.output) * (pooled > 0)
    window_indices = max_indices + np.arange(max(_WIDTHS))[:, None, None]
    grad_filters = (
        np.einsum("tf,ptfd->pfd", grad_pooled, vectors[window_indices]) * _FILTER_MASK
    )
    grad_embeddings = np.zeros_like(network.embeddings)
    for ids in token_ids:
        np.add.at(
            grad_embeddings,
            ids[window_indices],
            grad_pooled[None, :, :, None] * network.filters[:, None],
        )
    grad_embeddings[-1] = 0
    return [
        grad_embeddings,
        grad_filters,
        grad_pooled.sum(axis=0),
        grad_logits @ pooled,
        grad_logits.sum(keepdims=True),
    ]
