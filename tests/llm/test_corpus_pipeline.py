"""End-to-end tests for the corpus pipeline, from documents to token files."""

from itertools import accumulate

import corpus_pipeline
from feedwright.llm.token_files import TokenFiles
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import frame

# Made-up placeholder for toxic language.
TOXIC_WORD = "grobnik"


def write_tables(spark, output_dir, docs_df, labels=(), benchmark_items=()):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    frame(spark, LABELS_SCHEMA, labels).write.parquet(f"{output_dir}/labels.parquet")
    frame(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(25, "item")
    clean = {doc_id: generate_text(100, doc_id) for doc_id in range(100, 300)}
    toxic = {
        doc_id: f"{generate_text(50, doc_id)} {TOXIC_WORD} {generate_text(50, -doc_id)}"
        for doc_id in range(300, 360)
    }
    duplicates = {400: clean[100], 401: f"{clean[101]} more", 402: clean[101].upper()}
    contaminated = {500: f"{generate_text(40, 500)} {benchmark_text}"}
    rows = [
        (doc_id, text, "aa", "A")
        for doc_id, text in (clean | toxic | duplicates | contaminated).items()
    ]
    docs_df = frame(spark, DOCUMENTS_SCHEMA, rows).unionByName(
        make_edge_case_corpus(spark), allowMissingColumns=True
    )
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(150, 350)]
    input_dir = write_tables(spark, tmp_path, docs_df, labels, [(1, benchmark_text)])
    output_dir = str(tmp_path / "tokens")

    output_rows = (
        corpus_pipeline.run(spark, input_dir, output_dir).sort("start").collect()
    )
    # Source A has the highest weight but a small share of the words, so its filtered documents are all upsampled 2x.
    assert [row.doc_id for row in output_rows if (row.doc_id or 0) >= 100] == sorted(
        [*clean, *clean]
    )
    assert [row.start for row in output_rows] == list(
        accumulate((row.n_tokens for row in output_rows[:-1]), initial=0)
    )
    assert TokenFiles(spark, output_dir).lookup([100]).count() == 2


def test_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_empty_corpus(spark))
    )
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.collect() == []
    )
