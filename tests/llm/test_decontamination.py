"""Tests for benchmark decontamination. All benchmark questions defined here are synthetic."""

import re

import pytest

from feedwright.llm import jobs
from feedwright.llm.decontamination import (
    MatchConfig,
    canonicalize,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_empty_corpus,
    get_executed_plan,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import to_multiset, frame

ITEMS = "item_id long, text string"
RACE_QUESTION_TEMPLATE = (
    "{a} runs {x} {unit} every morning while {b} walks only {y} {unit} along the same river. "
    "If {c} keeps this up for {z} days, how much farther than {d} has {e} gone by the end?"
)


def make_race_question(**overrides):
    defaults = {
        "a": "Tom",
        "b": "Ann",
        "c": "Tom",
        "d": "Ann",
        "e": "Tom",
        "x": 5,
        "y": 2,
        "z": 14,
        "unit": "km",
    }
    return RACE_QUESTION_TEMPLATE.format(**defaults | overrides)


def test_canonicalize_masks_names_numbers_and_units(spark):
    canonical_df = canonicalize(
        make_corpus(
            spark, ["Mia paid $1,200.50 for twelve KG (15%) in 3 hours; NASA didn't."]
        )
    )
    assert " ".join(canonical_df.first().template) == (
        "<name> paid <unit> <number> for <number> <unit> <number> <unit> in <number> <unit> nasa didn t"
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(max_broadcast_windows=0)]
)
def test_matches_verbatim_and_reparameterised_questions(spark, as_if_large, matching):
    verbatim = [
        make_race_question(),
        make_race_question().upper(),
        make_race_question().lower(),
        make_race_question().title(),
        make_race_question().replace(" ", " |\n"),
        make_race_question()[:100],
    ]
    reparameterised = [
        make_race_question(
            a="Bob",
            c="Bob",
            e="Bob",
            b="Zoë",
            d="Zoë",
            x="1,200",
            y=3.5,
            z="nine",
            unit="miles",
        ),
        make_race_question(x=7),
    ]
    clean = [
        make_race_question(a="Bob", b="Sue", c="Kim", d="Lee", e="Max", x=9, y=9, z=9),
        "every morning while the others walk along the same river",
        " ".join(map(str, range(100, 140))),
        "what is the capital",
    ]
    texts = [
        f"{generate_text(30, 1)} {text} {generate_text(30, 2)}"
        for text in [*verbatim, *reparameterised, *clean, "is a whale a fish"]
    ]
    items = [
        (1, make_race_question()),
        (1, make_race_question()),
        (2, " ".join(map(str, range(20)))),
        (3, "Is a whale a fish?"),
        (4, "the"),
    ]
    matches_df = find_benchmark_matches(
        make_corpus(spark, texts),
        frame(spark, ITEMS, [*items, (5, None), (None, "")]),
        matching,
    )
    expected = [
        (doc_id, 1, doc_id >= len(verbatim))
        for doc_id in range(len(verbatim) + len(reparameterised))
    ]
    assert to_multiset(
        matches_df, "doc_id", "item_id", "reparameterised"
    ) == to_multiset([*expected, (len(texts) - 1, 3, False)])
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(matches_df)
    )


def test_matches_verbatim_prefix_when_later_slots_are_inconsistent(spark):
    docs_df = make_corpus(
        spark, [f"{generate_text(30, 1)} {make_race_question(d='Lee', e='Max')}"]
    )
    matches_df = find_benchmark_matches(
        docs_df, frame(spark, ITEMS, [(1, make_race_question())])
    )
    prefix_length = make_race_question(d="Lee").split().index("Lee")
    assert to_multiset(
        matches_df, "item_id", "matched_words", "reparameterised"
    ) == to_multiset([(1, prefix_length, False)])


def test_sample_corpus_contamination_agrees_with_ngram_overlap(
    spark, corpus_dir, corpus_sql
):
    def get_ngrams(text, n):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[start:] for start in range(n))))

    def find_overlapping_docs(n):
        benchmark_ngrams = set().union(
            *(
                get_ngrams(text, n)
                for (text,) in corpus_sql("SELECT text FROM benchmark")
            )
        )
        documents = corpus_sql("SELECT doc_id, text FROM documents")
        return {
            doc_id
            for doc_id, text in documents
            if get_ngrams(text, n) & benchmark_ngrams
        }

    rows = jobs.benchmark_contamination(spark, corpus_dir).collect()
    assert len(rows) == corpus_sql("SELECT count(*) FROM documents")[0][0]
    assert (
        set()
        < find_overlapping_docs(13)
        <= {row.doc_id for row in rows if row.contaminated}
        <= find_overlapping_docs(8)
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)
    suffix = " ".join(EDGE_CASE_ROWS[9][1].split()[-20:])
    matches_df = find_benchmark_matches(
        docs_df,
        frame(
            spark,
            ITEMS,
            [(7, generate_text(20, 1)), (None, suffix), (3, generate_text(20, 1))],
        ),
    )
    flags_df = flag_contaminated(docs_df, matches_df)
    expected = {(1, 2, 3, 1.0): 2, (None, 2, 3, 1.0): 1, (6, 1, None, 1.0): 1}
    assert flags_df.count() == len(EDGE_CASE_ROWS)
    assert (
        to_multiset(
            flags_df.where("contaminated"), "doc_id", "n_items", "item_id", "coverage"
        )
        == expected
    )
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df, "doc_id"
    ) == to_multiset((n,) for n in (1, None, 2, 3, 4, 5, 7, 8))


def test_handles_empty_tables(spark):
    assert (
        find_benchmark_matches(
            make_empty_corpus(spark), frame(spark, ITEMS, [(1, make_race_question())])
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            make_corpus(spark, [make_race_question()]), frame(spark, ITEMS, [])
        ).collect()
        == []
    )
