"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po wa hi".split(),
    "bb": "sch ung ber eit ach ver lich gen ö ß".split(),
    "cc": "eau que oi ment é ç elle tre vi aux".split(),
    "dd": "да не го ри сто ка мы жи ло ве".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    score text_hash set_id size copies label key words start count threshold n_tokens ids target slice tokens first
    expected turn rejected template component_id
""".split()


def words(count, seed, lang="aa"):
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count, seed, lang="aa"):
    return " ".join(words(count, seed, lang))


def make_corpus(spark, texts):
    """Build a corpus with sequential document IDs starting at 0, spread across several partitions."""
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
    ).repartition(3)


EDGE_CASE_ROWS = [
    (1, generate_text(60, 1), "aa", "web"),
    (1, generate_text(60, 1), "aa", "web"),
    (1, generate_text(70, 2), "aa", "web"),
    (None, generate_text(40, 3), "aa", "web"),
    (None, generate_text(60, 1), None, None),
    (2, None, None, None),
    (3, "", "aa", "books"),
    (4, " \t\r\n\x0b\x0c", "bb", ""),
    (5, "12 + 7 = 19", None, "books"),
    (6, generate_text(200_000, 4, "bb"), "bb", "books"),
    (7, "x" * 5000, "aa", "web"),
    (8, "naïve café 😀 <|endoftext|> 中文\x00end", "cc", None),
]


def make_edge_case_corpus(spark):
    """Build a corpus with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return frame(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a b"]}
    )


def make_empty_corpus(spark):
    return frame(spark, DOCUMENTS_SCHEMA, [])


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
