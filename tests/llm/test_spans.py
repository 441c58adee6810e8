"""Tests for vectorized word splitting, hashing and pre-tokenization against plain Python and the reference tokenizer."""

import json
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedwright.llm.corpus import split_batches
from feedwright.llm.pretokens import PreTokenizer, tokenizer_path
from feedwright.llm.spans import WORD_BYTE_CLASSES, TextBatch, group_sums

EDGE_CASE_FRAGMENTS = [
    *"aZs19 .,'<|=-\n\t\r\x0b\x0c\x00\x1c\x7f\x85\xa0    　éßàΣİ̸́中😀²",
    *("'s", "'LL", "  ", "<|endoftext|>", "<|startoftext|>", "<|eNDOFTEXt|>", "word"),
]
TEXT_LIST_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


@cache
def tokenizers_of(path):
    return PreTokenizer(path), Tokenizer.from_file(path)


def assert_tokenization_matches(path, texts):
    pre_tokenizer, reference_tokenizer = tokenizers_of(path)
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    ids, offsets = pre_tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    distinct_pretokens, indices, offsets = pre_tokenizer.split(
        pa.array(texts, pa.string())
    )
    assert group_sums(
        pre_tokenizer.count(pre_tokenizer.normalize(distinct_pretokens))[indices],
        offsets,
    ).tolist() == list(map(len, expected))


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_word_spans_match_regex_and_hash_consistently(texts):
    batch = TextBatch(pa.array(["before", *texts], pa.string()).slice(1))
    starts, ends, offsets = batch.tokens(WORD_BYTE_CLASSES)
    words = [
        batch.data[start:end].tobytes().decode() for start, end in zip(starts, ends)
    ]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert [words[start:end] for start, end in zip(offsets, offsets[1:])] == expected
    hashes = batch.hashes(starts, ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=TEXT_LIST_STRATEGY)
@settings(deadline=None, max_examples=600)
def test_pre_tokenization_preserves_token_ids(name, texts):
    assert_tokenization_matches(tokenizer_path(name), texts)


def test_unrecognized_tokenizer_falls_back_to_unsplit_texts(tmp_path):
    tokenizer_config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    assert_tokenization_matches(str(path), ["one,two\nthree", None, "4x"])


def test_split_batches_limits_size_and_preserves_rows():
    texts = ["a" * 4, None, "b" * 30, *["c"] * 7]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 10, 4)
    ]
    assert list(np.concatenate(batches)) == texts and list(map(len, batches)) == [
        2,
        1,
        4,
        3,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenization_matches_for_latin_and_cyrillic_characters(name):
    assert_tokenization_matches(
        tokenizer_path(name),
        [
            f"a{chr(code_point)}b {chr(code_point)}e\n{chr(code_point)}"
            for code_point in range(0x530)
        ],
    )
