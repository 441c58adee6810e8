"""Tests for token files and token counts against the reference tokenizer run on unsplit texts."""

import struct
import zlib
from functools import cache
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from feedwright.llm import jobs
from feedwright.llm.pretokens import tokenizer_path
from feedwright.llm.token_counts import count_tokens
from feedwright.llm.token_files import OrcLayout, TokenFiles
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, to_multiset, frame


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encode_token_ids(text, name=jobs.TRAINING_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def count_scanned_rows(df):
    """Run the query and return the number of rows the document scan outputs after index-based data skipping."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_stored_token_ids_match_tokenizer_on_sample_corpus(
    spark, as_if_large, corpus_dir, corpus_sql
):
    documents = corpus_sql("SELECT doc_id, text FROM documents ORDER BY 1")
    ids_by_doc = {doc_id: [*encode_token_ids(text), 0] for doc_id, text in documents}
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(
            ids_by_doc.items(), accumulate(map(len, ids_by_doc.values()), initial=0)
        )
    ]
    assert_same_rows(jobs.stored_token_ids(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip(spark, as_if_large, tmp_path):
    token_files = jobs.write_token_files(make_edge_case_corpus(spark), str(tmp_path))
    rows = token_files.read().sort("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(
        (row[0], [*encode_token_ids(row[1]), 0]) for row in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [None, None, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.write_token_files(make_edge_case_corpus(spark), str(tmp_path))


def test_lookups_skip_row_groups_using_row_index_and_bloom_filter(
    spark, configure, tmp_path
):
    docs_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(2 * i, generate_text(30, i), "aa", "web") for i in range(30_000)],
    )
    token_files = TokenFiles(spark, str(tmp_path))
    layout = OrcLayout(stripe_bytes=1 << 20)
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    token_files.write(docs_df, tokenizer_path(jobs.TRAINING_TOKENIZER), 0, layout)
    (path,) = (tmp_path / "documents").glob("*.orc")
    assert orc.ORCFile(path).nstripes > 1 and orc.ORCFile(path).row_index_stride == 1000
    assert [row.ids for row in token_files.lookup([5000]).collect()] == [
        [*encode_token_ids(generate_text(30, 2500)), 0]
    ]
    assert count_scanned_rows(token_files.lookup([5000])) == 1000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(token_files.lookup([5001])) == 0
    configure({"spark.sql.files.maxPartitionBytes": "256k"})
    assert token_files.read().selectExpr("spark_partition_id()").distinct().count() > 1


def test_token_counts_match_tokenizer_on_sample_corpus(spark, corpus_dir, corpus_sql):
    documents = corpus_sql("SELECT doc_id, text FROM documents")
    expected_counts = [
        (
            doc_id,
            len(text.encode()),
            len(encode_token_ids(text, jobs.COUNTING_TOKENIZER)),
        )
        for doc_id, text in documents
    ]
    assert_same_rows(
        jobs.token_counts(spark, corpus_dir),
        [(*row, row[2] > 2048) for row in expected_counts],
    )


@pytest.mark.parametrize(
    ("name", "common"),
    [
        (jobs.COUNTING_TOKENIZER, 0),
        (jobs.COUNTING_TOKENIZER, 50),
        (jobs.TRAINING_TOKENIZER, 5000),
    ],
)
def test_token_counts_match_tokenizer_on_edge_case_rows(
    spark, as_if_large, name, common
):
    counts_df = count_tokens(
        make_edge_case_corpus(spark), tokenizer_path(name), common
    ).select("doc_id", "n_bytes", "n_tokens")
    expected = [
        (row[0], len((row[1] or "").encode()), len(encode_token_ids(row[1], name)))
        for row in EDGE_CASE_ROWS[1:]
    ]
    assert_same_rows(counts_df, expected)


def test_empty_corpus_returns_no_rows(spark):
    assert jobs.write_token_files(make_empty_corpus(spark)).checksums().collect() == []
    assert (
        count_tokens(
            make_empty_corpus(spark), tokenizer_path(jobs.COUNTING_TOKENIZER)
        ).collect()
        == []
    )
