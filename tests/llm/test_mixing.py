"""Tests for resampling sources to target mixture weights."""

from collections import Counter, defaultdict

import pytest

from feedwright.llm import jobs
from feedwright.llm.mixing import MixConfig, apply_mix, plan_mix
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_empty_corpus,
    make_edge_case_corpus,
)
from tests.support import to_multiset, frame


def compute_expected_targets(sizes):
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(plan_rows):
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = sorted(by_source[source], key=lambda row: (row.size, row.doc_id or 0))
        sampling_rate = target / (sizes[source] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert abs(sum(row.copies * row.size for row in rows) - target) <= rows[-1].size
        cumulative_copies = 0
        for count, row in enumerate(rows, 1):
            cumulative_copies += row.copies
            assert (
                0 <= row.copies <= 2
                and abs(cumulative_copies - count * sampling_rate) < 1
            )


def test_sample_corpus_mix_meets_targets(spark, corpus_dir, corpus_sql):
    plan_rows = jobs.source_mix(spark, corpus_dir).collect()
    sizes = corpus_sql(
        r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) FROM documents"
    )
    assert {row.doc_id: row.size for row in plan_rows} == dict(sizes)
    assert all(row.taken == row.copies * row.size for row in plan_rows)
    assert_meets_targets(plan_rows)


def test_skewed_source_sampling_is_independent_of_partitioning(spark, configure):
    rows = [
        (n, "w " * (n * 7 % 23), "aa", ("hot", "hot", "Z", "é", None)[n % 5])
        for n in range(2000)
    ]
    baseline = plan_mix(frame(spark, DOCUMENTS_SCHEMA, rows), jobs.RECIPE).collect()
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    assert to_multiset(
        plan_mix(frame(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(4), jobs.RECIPE)
    ) == to_multiset(baseline)
    assert_meets_targets(baseline)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)
    plan_df = plan_mix(docs_df, jobs.RECIPE)
    assert_meets_targets(rows := plan_df.collect())
    assert [row.size for row in rows if row.doc_id == 1] == [190]
    copies = {(row.doc_id, row.source): row.copies for row in rows}
    expected = Counter()
    for row in EDGE_CASE_ROWS:
        expected[row] += copies[row[0], row[3]]
    mixed_df = apply_mix(docs_df, plan_df)
    assert (
        mixed_df.columns == docs_df.columns
        and to_multiset(mixed_df, "doc_id", "text", "lang", "source") == +expected
    )


def test_handles_empty_table(spark):
    assert (
        apply_mix(
            make_empty_corpus(spark), plan_mix(make_empty_corpus(spark), jobs.RECIPE)
        ).collect()
        == []
    )


def test_targets_are_capped_when_budget_cannot_be_met():
    assert MixConfig(lambda _: [1, 0, 1], budget=5).targets(
        {"a": 10, "b": 10, None: 0}
    ) == {"a": 20, "b": 0, None: 0}


def test_raises_on_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_mix(
            make_edge_case_corpus(spark), MixConfig(jobs.RECIPE.weigh, max_sources=2)
        )
