"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary classifier over hashed byte n-grams separates the languages
with that bit set from the rest. The predicted language is the one whose codeword is nearest to the classifier outputs,
which tolerates a few bit errors. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): each bit's logistic loss
is weighted by that classifier's reliability on that language.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import map_texts
from feedwright.llm.spans import TextBatch, counts_to_group_ids
from feedwright.llm.training import (
    Adam,
    TrainingSample,
    SampleLimit,
    draw_sample,
    iter_minibatches,
    sigmoid,
)

UNDETERMINED = "und"
_LONGEST_NGRAM, _BUCKET_BITS = 4, 13
_BATCH_BYTES = 2 << 20
_STEPS, _BATCH = 400, 64
# Up to this many languages, use an exhaustive code with one bit for every binary split of the languages.
_MAX_EXHAUSTIVE_LANGUAGES = 7


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. ``codewords`` (+1/-1) and ``reliability`` have a row per language; ``weights`` a column per bit."""

    languages: np.ndarray
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest language, its probability and its margin over the runner-up for each row of logits."""
        loss_if_set = np.logaddexp(0, -logits)
        loss_if_clear = np.logaddexp(0, logits)
        is_set = self.codewords > 0
        distances = (
            loss_if_set @ (self.reliability * is_set).T
            + loss_if_clear @ (self.reliability * ~is_set).T
        )
        # Two codewords differ in about half of the bits, so a difference in distance is half the log odds.
        likelihoods = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        sorted_probs = np.sort(
            likelihoods / likelihoods.sum(axis=1, keepdims=True), axis=1
        )
        return (
            self.languages[distances.argmin(axis=1)],
            sorted_probs[:, -1],
            sorted_probs[:, -1] - sorted_probs[:, -2:-1].sum(axis=1),
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.decode(_ngram_features(texts).astype(np.float64) @ self.weights)


def fit_language_model(
    docs: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a class-balanced sample bounded by ``sample_limit``.

    Rows with a null ID, a null language or no letters are ignored. If no rows remain, the model only predicts ``und``.
    """
    valid_docs = docs.where(
        F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & _has_letter()
    )
    return _fit_model(
        draw_sample(
            valid_docs,
            valid_docs.select("doc_id", F.col("lang").alias("label")),
            sample_limit,
            balanced=True,
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for each row of ``docs``.

    Predictions use the full text and no other column. A prediction is ambiguous if the runner-up's score is within
    ``min_margin``; ties go to the first language in code point order. Texts that are null or contain no letters are
    labeled ``und``, score 0 and are ambiguous.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    inputs = docs.select("doc_id", _has_letter().alias("has_letter"), "text")
    predictions = map_texts(
        inputs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang string, score double, lead double",
    )
    is_identified = F.col("has_letter") & (F.col("lang") != UNDETERMINED)
    return predictions.select(
        "doc_id",
        F.when(is_identified, F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(is_identified, F.col("score")).otherwise(0.0).alias("score"),
        F.when(is_identified, F.col("lead") < min_margin)
        .otherwise(True)
        .alias("ambiguous"),
    )


def codewords(num_classes: int) -> np.ndarray:
    """Build a +1/-1 codebook with one row per class and a large Hamming distance between rows."""
    if num_classes <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2 ** (num_classes - 1), 2))
        return (splits >> np.arange(num_classes)[:, None] & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_classes))
    balanced_splits = np.tile(np.arange(num_classes)[:, None] % 2 * 2.0 - 1, num_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(num_classes, 1)
        ].max(),
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit feature vector per text: the square roots of its hashed n-grams' relative frequencies."""
    padding, separator = (
        pa.scalar(text, texts.type) for text in (" " * (_LONGEST_NGRAM - 1), "")
    )
    # Pad with spaces before each text and after the last so that no n-gram spans two texts.
    padded = TextBatch(
        pc.binary_join_element_wise(
            padding, pc.utf8_lower(texts.fill_null("")), separator
        )
    )
    data = np.pad(padded.data, (0, _LONGEST_NGRAM), constant_values=ord(" "))
    counts = np.zeros(len(padded) << _BUCKET_BITS, np.float32)
    for start in range(0, len(padded.data), _BATCH_BYTES):
        size = min(_BATCH_BYTES, len(padded.data) - start)
        row_offsets = (
            counts_to_group_ids(np.diff(padded.offsets.clip(start, start + size)))
            << _BUCKET_BITS
        )
        hashes = np.zeros(size, np.uint32)
        bucket_indices = np.empty((_LONGEST_NGRAM, size), np.int64)
        for position in range(_LONGEST_NGRAM):
            hashes = (hashes + data[start + position :][:size]) * np.uint32(0x9E3779B1)
            np.add(
                row_offsets, hashes >> (32 - _BUCKET_BITS), out=bucket_indices[position]
            )
        counts += np.bincount(bucket_indices.ravel(), minlength=len(counts))
    totals = (_LONGEST_NGRAM * np.diff(padded.offsets)).astype(np.float32)
    return np.sqrt(counts.reshape(len(padded), -1) / totals[:, None])


def _fit_model(sample: TrainingSample) -> LanguageModel:
    if not len(sample.labels):
        return LanguageModel(
            np.array([UNDETERMINED]),
            codewords(1),
            np.ones((1, 1)),
            np.zeros((1 << _BUCKET_BITS, 1)),
        )
    languages, class_ids = np.unique(sample.labels, return_inverse=True)
    codebook = codewords(len(languages))
    rng = np.random.default_rng(0)
    texts = pa.chunked_array(sample.texts)
    weights = np.zeros((1 << _BUCKET_BITS, codebook.shape[1]), np.float32)
    optimizer = Adam([weights], rate=0.05, decay=0.02)
    for batch in iter_minibatches(len(class_ids), _BATCH, _STEPS, rng):
        features = _ngram_features(
            pa.array([_random_crop(texts[i].as_py(), rng) for i in batch])
        )
        errors = sigmoid(features @ weights) - (codebook[class_ids[batch]] > 0)
        optimizer.step([features.T @ errors / len(batch)])

    logits = np.concatenate(
        [_ngram_features(chunk) @ weights for chunk in sample.texts]
    )
    correct_counts = np.ones_like(codebook)
    np.add.at(correct_counts, class_ids, logits * codebook[class_ids] > 0)
    return LanguageModel(
        languages,
        codebook,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights.astype(np.float64),
    )


def _random_crop(text: str, rng: np.random.Generator) -> str:
    """Crop the text to a short random span half of the time, so the classifiers also learn to handle short inputs."""
    length = int(2 ** rng.uniform(3, 8))
    if rng.random() < 0.5 or length >= len(text):
        return text
    start = text.rfind(" ", 0, rng.integers(len(text) - length)) + 1
    end = text.find(" ", start + length)
    return text[start:end] if end > 0 else text[start:]
