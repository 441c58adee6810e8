"""Tests for top-k inner product search, checked against brute-force scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from feedwright.llm import jobs, jobs_sql
from feedwright.llm.impact_search import (
    ImpactIndex,
    TileConfig,
    quantize_embeddings,
    top_inner_products,
)
from tests.support import assert_same_rows, frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, score string"


@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=40),
        elements=st.integers(-3000, 3000),
    ),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=300)
def test_index_search_matches_brute_force(matrix, k):
    for query in (matrix[0], -matrix[-1]):
        indices, scores = ImpactIndex(matrix).search(query, k)
        assert (
            list(zip(-scores, indices))
            == sorted(zip(-(matrix @ query), range(len(matrix))))[:k]
        )


def test_index_prunes_most_vectors_before_exact_scoring():
    matrix = np.random.default_rng(0).normal(0, 32, (5000, 64)).astype(np.int64)
    index = ImpactIndex(matrix)
    for query in matrix[:50]:
        candidates = index.possible_members(query, 5)
        assert len(candidates) <= len(matrix) / 8 and set(
            np.argsort(-(matrix @ query))[:5]
        ) <= set(candidates)


def test_sample_embeddings_match_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        jobs.nearest_embeddings(spark, corpus_dir),
        corpus_sql(jobs_sql.NEAREST_EMBEDDINGS),
    )


def test_breaks_ties_by_id_across_shards(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, (300, 6))
    matrix[::3] = matrix[0]
    vectors_df = frame(
        spark, "vec_id long, vector array<long>", list(enumerate(matrix.tolist()))
    )
    expected = []
    for query_id in range(0, 300, 10):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((matrix @ matrix[query_id]).tolist())
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        top_inner_products(
            vectors_df, vectors_df.where("vec_id % 10 = 0"), 5, TileConfig(70, 8)
        ),
        expected,
    )


@pytest.mark.parametrize("tiling", [TileConfig(), TileConfig(1, 1)])
def test_handles_edge_case_rows(spark, tiling):
    valid_rows = [
        (0, [1.0, -0.3]),
        (0, [1.0, -0.3]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0]),
        (3, [0.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [-float("inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = quantize_embeddings(
        frame(
            spark,
            EMBEDDINGS_SCHEMA,
            [(*row, "clash") for row in valid_rows + invalid_rows],
        ),
        scale=2,
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id IN (0, 2, 6)"), 5, tiling
    )
    assert_same_rows(
        result_df,
        [
            (0, 1, 1, 2),
            (0, 2, 2, 0),
            (0, 3, 3, -2),
            (2, 1, 0, 0),
            (2, 2, 1, 0),
            (2, 3, 3, 0),
        ],
    )
    empty_df = vectors_df.where("vec_id > 99")
    assert (
        top_inner_products(empty_df, vectors_df, 5).collect()
        == top_inner_products(vectors_df, empty_df, 5).collect()
        == []
    )
