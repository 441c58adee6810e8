"""Tests for chunk-level deduplication of passages."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwright.llm import jobs
from feedwright.llm.chunk_dedup import chunk_texts, remove_duplicate_passages
from feedwright.llm.spans import TextBatch
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import to_multiset


def get_chunks(*texts):
    chunks = chunk_texts(TextBatch(pa.array(texts, pa.string())), 12)
    return list(
        zip(
            *(
                chunks[name].tolist()
                for name in ("text", "start", "bytes", "words", "digest")
            )
        )
    )


def assert_only_duplicates_removed(texts, rows):
    """Assert that the 16 bytes at the midpoint of each removed span occur earlier, and that other text is unchanged."""
    preceding_bytes = b""
    for text, row in zip(texts, rows, strict=True):
        remaining = bytearray(text.encode())
        original = text.encode()
        for start, end in reversed(row.removed):
            midpoint = (start + end) // 2
            assert (
                original[midpoint - 8 : midpoint + 8]
                in preceding_bytes + original[: midpoint + 7]
            )
            del remaining[start:end]
        assert (
            row.text == remaining.decode()
            and row.removed_bytes
            == len(original) - len(remaining)
            <= row.repeated_bytes
        )
        preceding_bytes += original


@given(
    st.lists(
        st.none()
        | st.text()
        | st.integers(0, 60).map(lambda count: generate_text(count, count)),
        max_size=5,
    )
)
@settings(deadline=None)
def test_chunks_are_contiguous_and_independent_of_batch(texts):
    batch_chunks = get_chunks(*texts)
    for index, text in enumerate(texts):
        text_chunks = [chunk[1:] for chunk in batch_chunks if chunk[0] == index]
        assert text_chunks == [chunk[1:] for chunk in get_chunks(text)]
        offsets = [0, *(start + size for start, size, _, _ in text_chunks)]
        assert [chunk[0] for chunk in text_chunks] == offsets[:-1] and offsets[
            -1
        ] == len((text or "").encode().rstrip())
        assert all(num_words <= 12 for _, _, num_words, _ in text_chunks)


def test_insertion_changes_only_nearby_chunks():
    prefix = generate_text(500, 1)
    suffix = generate_text(500, 2)
    original, edited = (
        {chunk[-1] for chunk in get_chunks(f"{prefix}{middle}{suffix}")}
        for middle in (" ", " new words ")
    )
    assert len(original) > 100 and len(original - edited) <= 5


def test_keeps_only_first_occurrence_of_duplicate_passages(spark, as_if_large):
    texts = [
        f"{generate_text(n % 40, n)} {generate_text(51, f'passage {n % 100}')} {generate_text(n % 7 * 9, -n)}"
        for n in range(300)
    ]
    texts += [
        f"{generate_text(80, f'clean {n}')} {generate_text(12, 'footer')}"
        for n in range(50)
    ]
    rows = remove_duplicate_passages(make_corpus(spark, texts)).sort("doc_id").collect()
    assert [row.has_repeat for row in rows] == [True] * 300 + [False] * 50
    assert [row.removed_bytes > 0 for row in rows] == [False] * 100 + [True] * 200 + [
        False
    ] * 50
    assert_only_duplicates_removed(texts, rows)
    assert (
        remove_duplicate_passages(make_corpus(spark, texts).coalesce(1))
        .sort("doc_id")
        .collect()
        == rows
    )


def test_removes_duplicates_within_document_and_in_text_without_spaces(spark):
    cjk_text = "".join(
        random.Random(0).choices("日月山川田人口目耳手足雨竹米貝石糸花虫犬", k=400)
    )
    texts = [
        f"{generate_text(60, 1)} {generate_text(30, 2)} {generate_text(60, 1)}",
        cjk_text,
        f"別{cjk_text}",
    ]
    rows = remove_duplicate_passages(make_corpus(spark, texts)).sort("doc_id").collect()
    assert [row.removed_bytes > 0 for row in rows] == [True, False, True] and rows[
        0
    ].text.startswith(generate_text(60, 1))
    assert_only_duplicates_removed(texts, rows)


def test_removes_duplicate_passages_from_sample_corpus(spark, corpus_dir, corpus_sql):
    texts = [
        text for (text,) in corpus_sql("SELECT text FROM documents ORDER BY doc_id")
    ]
    rows = jobs.texts_without_repeats(spark, corpus_dir).sort("doc_id").collect()
    seen_hashes = set()
    for text, row in zip(texts, rows, strict=True):
        words = text.split(" ")
        passage_hashes = {
            hash(tuple(words[start : start + 51])) for start in range(len(words) - 50)
        }
        assert row.removed_bytes or not passage_hashes & seen_hashes
        seen_hashes |= passage_hashes
    assert_only_duplicates_removed(texts, rows)


def test_handles_edge_case_rows(spark):
    result_df = remove_duplicate_passages(make_edge_case_corpus(spark)).where(
        "doc_id IS DISTINCT FROM 7"
    )
    expected = [
        (None, "") if row == EDGE_CASE_ROWS[4] else row[:2]
        for row in EDGE_CASE_ROWS
        if row[0] != 7
    ]
    assert to_multiset(result_df, "doc_id", "text") == to_multiset(expected)
    assert remove_duplicate_passages(make_empty_corpus(spark)).collect() == []
    assert to_multiset(
        remove_duplicate_passages(make_corpus(spark, [None, ""])),
        "text",
        "removed_bytes",
    ) == to_multiset([(None, 0), ("", 0)])
