"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from feedwright.llm import jobs, jobs_sql
from feedwright.llm.components import connected_components
from feedwright.llm.near_duplicates import (
    SimilarityConfig,
    find_components,
    find_similar_pairs,
    drop_near_duplicates,
)
from feedwright.llm.token_groups import TokenGroupJoin
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    words,
)
from tests.support import assert_same_rows, to_multiset, frame


def shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(sets, threshold_percent=80):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def find_component_roots(edges, num_nodes):
    roots = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def make_near_duplicate_texts():
    """Generate near-threshold clusters, a long chain, boilerplate, duplicates, and pairs at and just below 80% Jaccard."""
    rng = random.Random(0)
    boilerplate = generate_text(40, "boilerplate")
    chain_words = words(400, "chain")
    boundary_words = words(15, "edge")
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(1, 9), seed)}" for seed in range(60)
    ]
    for cluster, size in enumerate((150, 20, 3, 2, 2)):
        for _ in range(size):
            edited = words(120, f"cluster {cluster}")
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(120)] = rng.choice(["", "x", str(rng.random())])
            texts.append(" ".join(edited))
    texts += [
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[:14]),
        generate_text(11, "short"),
        generate_text(13, "short"),
    ]
    texts += [None, None, "", " ", "One two", "one\tTWO", "one two three", "É", "é"]
    rng.shuffle(texts)
    return texts


def test_sample_corpus_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, corpus_dir),
        corpus_sql(jobs_sql.NEAR_DUPLICATE_GROUPS),
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=55)]
)
def test_components_match_brute_force(spark, as_if_large, similarity):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, similarity.words) for text in texts]
    expected = zip(
        range(len(texts)),
        map(len, sets),
        find_component_roots(
            brute_force_similar_pairs(sets, similarity.percent), len(texts)
        ),
    )
    components_df = find_components(make_corpus(spark, texts), similarity)
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"), list(expected)
    )


def test_similar_pairs_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    edges = brute_force_similar_pairs(list(map(shingles, texts)))
    pairs_df, docs_df = find_similar_pairs(make_corpus(spark, texts))
    rows = docs_df.sort("doc_id").collect()
    assert [row.n_links for row in rows] == [
        sum(row.doc_id in edge for edge in edges) for row in rows
    ]
    set_id_pairs = {tuple(sorted(rows[node].set_id for node in edge)) for edge in edges}
    assert_same_rows(
        pairs_df, [(left, right) for left, right in set_id_pairs if left != right]
    )


def test_large_groups_are_processed_in_blocks(spark, tmp_path):
    sets = list(
        {frozenset(map(hash, shingles(text))) for text in make_near_duplicate_texts()}
        - {frozenset()}
    )
    sets_df = frame(
        spark, "set_id long, tokens array<long>", list(enumerate(map(list, sets)))
    )
    join = TokenGroupJoin(80, str(tmp_path), block_tokens=5000)
    edges = brute_force_similar_pairs(sets)
    assert_same_rows(join.links(sets_df), edges)
    spanning_edges = join.connecting_links(sets_df).collect()
    assert (
        find_component_roots(spanning_edges, len(sets))
        == find_component_roots(edges, len(sets))
        and len(spanning_edges) < len(edges) / 2
    )


def test_connected_components_on_path_and_star_graphs(spark, tmp_path):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(200, n) for n in range(100, 200)]
        + [(5, 5), (1, 0), (300, 300)]
    )
    components_df = connected_components(
        frame(spark, "left long, right long", edges), str(tmp_path)
    )
    assert_same_rows(
        components_df,
        [(n, 0) for n in range(1, 61)] + [(n, 100) for n in range(101, 201)],
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)
    components_df = find_components(docs_df)
    component_ids = [1, 1, 1, None, 1, 2, 3, 4, 5, 6, 7, 8]
    expected = [
        (row[0], len(shingles(row[1])), component_id)
        for row, component_id in zip(EDGE_CASE_ROWS, component_ids, strict=True)
    ]
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == to_multiset([*EDGE_CASE_ROWS[1:4], *EDGE_CASE_ROWS[5:]])


def test_handles_empty_table(spark):
    assert (
        drop_near_duplicates(
            make_empty_corpus(spark), find_components(make_empty_corpus(spark))
        ).collect()
        == []
    )
