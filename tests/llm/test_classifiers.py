"""Tests for the language, quality and toxicity classifiers: held-out accuracy and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwright.llm import jobs, language, quality, toxicity
from feedwright.llm.training import SampleLimit, draw_sample, sigmoid
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import to_multiset, frame

# Made-up placeholder for toxic language.
TOXIC_WORD = "grobnik"


def held_out_pairs(result_df, true_labels, prediction_col, modulus, remainder):
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % modulus == remainder)
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [
        (row[prediction_col], true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]


def compute_accuracy(pairs):
    return sum(predicted == actual for predicted, actual in pairs) / len(pairs)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs_df = make_corpus(spark, [generate_text(20, seed) for seed in range(300)])
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < 10).cast("int").alias("label")
    )
    sample = draw_sample(docs_df, labels_df, SampleLimit(documents=60), balanced=True)
    assert (len(sample.labels), sample.labels.sum()) == (60, 10)
    repartitioned_sample = draw_sample(
        docs_df.repartition(5), labels_df, SampleLimit(documents=60), balanced=True
    )
    assert pa.chunked_array(repartitioned_sample.texts) == pa.chunked_array(
        sample.texts
    )
    texts = pa.chunked_array(
        draw_sample(
            docs_df, labels_df, SampleLimit(text_bytes=1000), balanced=False
        ).texts
    )
    assert 800 < sum(map(len, texts.to_pylist())) <= 1000


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir, corpus_sql):
    true_labels = dict(corpus_sql("SELECT doc_id, lang FROM documents"))
    assert (
        compute_accuracy(
            held_out_pairs(
                jobs.document_languages(spark, corpus_dir),
                true_labels,
                "lang_pred",
                4,
                2,
            )
        )
        >= 0.98
    )


@pytest.mark.parametrize("count", [4, 7, 40])
def test_decode_corrects_single_bit_error(count):
    codewords = language.codewords(count)
    model = language.LanguageModel(
        np.arange(count), codewords, np.ones_like(codewords) / codewords.shape[1], None
    )
    outputs = 3 * codewords
    outputs[:, 1] *= -1
    assert model.decode(outputs)[0].tolist() == list(range(count))


def test_language_id_handles_edge_case_rows(spark):
    rows = [
        (100 * n + i, generate_text(80, i, lang), lang, "web")
        for n, lang in enumerate(SYLLABLES)
        for i in range(20)
    ]
    model = language.fit_language_model(frame(spark, DOCUMENTS_SCHEMA, rows))
    predictions = language.identify_languages(
        make_edge_case_corpus(spark), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert {row[1:] for row in predictions if row.doc_id in (2, 3, 4, 5)} == {
        ("und", 0.0, True)
    }
    assert {
        (row.lang_pred, row.ambiguous) for row in predictions if row.doc_id in (1, None)
    } == {("aa", False)}
    assert [row.lang_pred for row in predictions if row.doc_id == 6] == ["bb"]
    mixed_texts = [
        f"{generate_text(count, 1, 'aa')} {generate_text(100 - count, 1, 'bb')}"
        for count in range(0, 101, 2)
    ]
    flags = [
        row.ambiguous
        for row in language.identify_languages(make_corpus(spark, mixed_texts), model)
        .sort("doc_id")
        .collect()
    ]
    assert any(flags) and not flags[0] and not flags[-1]
    assert model.predict(
        pa.array([f"{generate_text(500, 1, 'aa')} {generate_text(20_000, 1, 'dd')}"])
    )[0] == ["dd"]


def test_language_id_with_minimal_training_data(spark):
    docs_df = make_corpus(spark, ["some words"])
    untrained_model = language.fit_language_model(make_empty_corpus(spark))
    assert to_multiset(
        language.identify_languages(docs_df, untrained_model)
    ) == to_multiset([(0, "und", 0.0, True)])
    assert to_multiset(
        language.identify_languages(docs_df, language.fit_language_model(docs_df))
    ) == to_multiset([(0, "aa", 1.0, False)])
    assert (
        language.identify_languages(make_empty_corpus(spark), untrained_model).collect()
        == []
    )
    assert set(
        language.fit_language_model(
            make_edge_case_corpus(spark).where("doc_id <> 6")
        ).languages
    ) == {"aa", "cc"}


def test_quality_accuracy_on_held_out_documents(spark, corpus_dir, corpus_sql):
    true_labels = dict(corpus_sql("SELECT doc_id, quality FROM labels"))
    pairs = held_out_pairs(
        jobs.quality_scores(spark, corpus_dir), true_labels, "predicted", 5, 0
    )
    assert (
        compute_accuracy(pairs) >= 0.95
        and compute_accuracy([pair for pair in pairs if pair[1] == 0]) >= 0.8
    )


def test_context_vectors_sum_index_vectors_of_adjacent_tokens(spark):
    texts = [generate_text(30, 1), None, "a b, a", "alone", generate_text(30, 1)]
    actual, (dimensions, signs) = (
        quality.build_context_vectors(make_corpus(spark, texts)),
        quality.build_index_vectors(),
    )
    expected = np.zeros_like(actual)
    for text in texts:
        buckets, _ = quality.hash_tokens_to_buckets(pa.array([text], pa.string()))
        for bucket, neighbour in [
            *zip(buckets, buckets[1:]),
            *zip(buckets[1:], buckets),
        ]:
            for dimension, sign in zip(dimensions[:, neighbour], signs):
                expected[bucket, dimension] += sign
    assert (actual == expected).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_quality_handles_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [
            (1, 1, 0),
            (1, 1, 0),
            (2, 0, 0),
            (6, 1, 0),
            (7, 0, 0),
            (5, None, 0),
            (None, 1, 0),
        ],
    )
    scores = quality.score_quality(
        docs_df, quality.fit_quality_network(docs_df, labels_df)
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[2] == dict(scores)[3] == dict(scores)[4] < dict(scores)[6]
    untrained_model = quality.fit_quality_network(make_empty_corpus(spark), labels_df)
    assert {
        score for _, score in quality.score_quality(docs_df, untrained_model).collect()
    } == {0.5}
    assert (
        quality.score_quality(make_empty_corpus(spark), untrained_model).collect() == []
    )


def test_toxicity_accuracy_on_held_out_documents(spark, large_data_dir):
    true_labels = dict(
        jobs.read_table(spark, large_data_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    pairs = held_out_pairs(
        jobs.toxicity_scores(spark, large_data_dir), true_labels, "predicted", 3, 1
    )
    assert compute_accuracy([pair for pair in pairs if pair[1]]) >= 0.9
    assert compute_accuracy([pair for pair in pairs if not pair[1]]) >= 0.99


def test_detects_toxic_word_at_any_position_in_long_text(spark):
    docs_df = make_corpus(
        spark,
        [
            f"{generate_text(20, n)} {TOXIC_WORD * (n % 5 == 0)} {generate_text(20, -n)}"
            for n in range(200)
        ],
    )
    model = toxicity.fit_toxicity_network(
        docs_df,
        frame(spark, LABELS_SCHEMA, [(n, 1, int(n % 5 == 0)) for n in range(200)]),
    )
    long_text = generate_text(30_000, 7)
    texts = [
        long_text,
        f"{TOXIC_WORD.upper()}! {long_text}",
        None,
        f"{long_text} {TOXIC_WORD}",
        "",
        f"{long_text} ({TOXIC_WORD}s) {long_text}",
    ]
    scores = model.score(pa.array(texts))
    assert (scores >= toxicity.DEFAULT_THRESHOLD).tolist() == [False, True] * 3
    assert [
        model.score(pa.array([text], pa.string()))[0] for text in texts
    ] == pytest.approx(scores, abs=1e-6)


def test_thresholds_are_calibrated_per_language(spark):
    scores_by_lang = {
        "aa": (0.1, 0.405),
        "bb": (0.855, 0.95),
        None: (0.1, 0.9),
        "rare": (0.1, 0.2),
    }
    rows = [
        (lang, n % 2, scores_by_lang[lang][n % 2])
        for lang in scores_by_lang
        for n in range(4 if lang == "rare" else 30)
    ]
    scores_df = frame(
        spark,
        "doc_id long, lang string, score double",
        [(n, r[0], r[2]) for n, r in enumerate(rows)],
    )
    labels_df = frame(
        spark, LABELS_SCHEMA, [(n, 1, row[1]) for n, row in enumerate(rows)]
    )
    assert dict(toxicity.calibrate_thresholds(scores_df, labels_df).collect()) == {
        "aa": 0.4,
        "bb": 0.86,
        None: 0.7,
    }


def test_toxicity_handles_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [(1, 1, 0), (1, 1, 0), (2, 1, 0), (3, 1, None), (None, 1, 1)],
    )
    classified_df = toxicity.classify_toxicity(docs_df, labels_df)
    assert to_multiset(classified_df, "threshold", "rejected") == {
        (0.7, False): len(EDGE_CASE_ROWS)
    }
    assert to_multiset(toxicity.drop_toxic(docs_df, classified_df)) == to_multiset(
        docs_df
    )
    assert (
        toxicity.classify_toxicity(make_empty_corpus(spark), labels_df).collect() == []
    )
