"""Detect benchmark contamination in a corpus, including items whose numbers, names and units were changed.

Documents and items are normalized to templates: "Tom ran 5 km." and "Mia ran 12 miles." both become ``<name> ran
<number> <unit>``. Sliding windows over the templates are hashed and joined, as are windows over the plain words, which
catch case-insensitive copies. Matching windows are grouped by alignment and their slots are checked for consistency. A
re-parameterised item substitutes values one-to-one throughout; text that only shares its phrasing does not. A verbatim
window always counts as a match, regardless of the surrounding slots.

Only built-in Spark SQL functions are used, so no Python runs on executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_doc_key_and_text,
    anti_join_documents,
)
from feedwright.operators.joins import join_on
from feedwright.storage.scratch import materialize

# English number words, and the units that may follow a number. Units also match with a plural suffix.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch ft foot feet yard mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter liter millilitre litre cup pint gallon
    ms sec second min minute h hr hour day week month year mph kph degree percent % cent dollar euro yen usd eur gbp
""".split()
CURRENCY_SIGNS = "$€£¥"

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# A token is a number with its separators, a word, or a currency or percent sign adjacent to a number.
_TOKEN_PATTERN = rf"[0-9]++(?:[.,][0-9]++)*+|[{_WORD_CHARS}]++|[{CURRENCY_SIGNS}](?=[0-9])|%(?<=[0-9]%)"
# These patterns expect a single space before each token, which lets the regex engine skip to token boundaries.
_NUMBER_PATTERN = (
    rf" (?:[0-9][^ ]*+|(?=[^ ]{{3,9}}+ )(?i:{'|'.join(NUMBER_WORDS)})(?= ))"
)
_UNIT_PATTERN = rf" <number> (?i:(?:{'|'.join(UNITS)})(?:e?s)?)(?= )"
_CURRENCY_PATTERN = rf" [{CURRENCY_SIGNS}] <"
_NAME_PATTERN = r" \p{Lu}\p{Ll}[^ ]*+"
_PLACEHOLDERS = {
    _NUMBER_PATTERN: " <number>",
    _UNIT_PATTERN: " <number> <unit>",
    _CURRENCY_PATTERN: " <unit> <",
    _NAME_PATTERN: " <name>",
}


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark items against documents.

    Windows are ``window`` words long. Shorter items form a single window, and items under ``min_item_words`` are
    ignored. A document is contaminated by an item if consistent windows cover at least ``min_words`` of the item's
    words, or at least the fraction ``min_coverage``. An alignment is consistent if at least the fraction
    ``min_consistency`` of its distinct (item value, document value) pairs could belong to a one-to-one substitution.
    For inconsistent alignments, only verbatim windows count.

    Up to ``max_broadcast_windows`` window hashes (8 bytes each) are broadcast. Above that, a shuffle join is used.
    """

    window: int = 8
    min_item_words: int = 4
    min_words: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.85
    max_broadcast_windows: int = 20_000_000


def canonicalize(df: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercased ``words`` and a ``template`` with placeholders for numbers, units and names.

    Every capitalized word is treated as a name, so a passage's template does not depend on its position in a sentence.
    """
    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
    )
    # Wrap the expensive expression in a generator so the optimizer cannot inline it into every use.
    tokenized = df.withColumn(
        "text", F.explode(F.array(F.concat_ws(" ", F.lit(""), tokens, F.lit(""))))
    )
    template = F.col("text")
    for pattern, placeholder in _PLACEHOLDERS.items():
        template = F.regexp_replace(template, pattern, placeholder)
    token_arrays = F.struct(
        _split_tokens(F.col("text")).alias("words"),
        _split_tokens(template).alias("template"),
    )
    return tokenized.select("*", F.inline(F.array(token_arrays))).drop("text")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that contaminates it.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``matched_words``, ``coverage`` (the fraction of the
    item matched) and ``reparameterised`` (whether a slot value changed). Matching ignores case, punctuation and
    whitespace. Null and empty texts never match. Duplicate rows in either input count once, and different items that
    share an ID are matched separately.
    """
    index = materialize(_build_benchmark_windows(benchmark, config))
    num_windows, widths = index.select(
        F.count("*"), F.collect_set(F.size("item_words"))
    ).first()
    keys = index.select("key").distinct()
    keys = F.broadcast(keys) if num_windows <= config.max_broadcast_windows else keys

    windows = canonicalize(select_doc_key_and_text(docs)).withColumn(
        "width", F.explode(F.lit(sorted(widths) or [config.window]))
    )
    windows = _explode_window_starts(windows).withColumn(
        "key", F.explode(F.array(*_window_hashes(config.window)))
    )
    matched_windows = windows.join(keys, "key", "left_semi").select(
        *DOC_KEY_COLUMNS, "key", "start", _slice_window("words").alias("words")
    )

    item_coverage = (
        _find_alignments(matched_windows.join(index, "key"), config.min_consistency)
        .withColumn("place", F.explode("places"))
        .groupBy(*DOC_KEY_COLUMNS, "item_id", "item_hash", "item_size")
        .agg(
            F.count_distinct("place").alias("matched_words"),
            F.max("reparameterised").alias("reparameterised"),
        )
        .withColumn("coverage", F.col("matched_words") / F.col("item_size"))
    )
    meets_threshold = (F.col("matched_words") >= config.min_words) | (
        F.col("coverage") >= config.min_coverage
    )
    return item_coverage.where(meets_threshold).select(
        *DOC_KEY_COLUMNS, "item_id", "matched_words", "coverage", "reparameterised"
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row of ``docs``.

    ``matches`` is the output of ``find_benchmark_matches``. The best match has the highest coverage, then the most
    matched words, then the smallest item ID. Clean documents have a null ``item_id``.
    """
    match_fields = F.struct("item_id", "matched_words", "coverage", "reparameterised")
    sort_key = F.struct(
        -F.col("coverage"), -F.col("matched_words"), "item_id", "reparameterised"
    )
    summary = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"), F.min_by(match_fields, sort_key).alias("best")
    )
    flagged = join_on(
        select_doc_key_and_text(docs).drop("text"),
        summary,
        DOC_KEY_COLUMNS,
        "left",
        null_safe=True,
    )
    flagged = flagged.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "best.*",
    )
    return flagged.fillna(
        {"n_items": 0, "matched_words": 0, "coverage": 0.0, "reparameterised": False}
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match from ``find_benchmark_matches``, keeping all columns."""
    return anti_join_documents(
        docs, materialize(matches.select(*DOC_KEY_COLUMNS).distinct())
    )


def _split_tokens(text: Column) -> Column:
    return F.split(F.lower(F.trim(text)), " ")


def _explode_window_starts(df: DataFrame) -> DataFrame:
    """Explode to one row per zero-based ``start`` offset at which a window of ``width`` words fits."""
    last_start = F.size("words") - F.col("width")
    return df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))


def _window_hashes(max_width: int) -> list[Column]:
    """Return a window's word hash and template hash. Both index the arrays directly to avoid copying a slice."""
    start, width = F.col("start"), F.col("width")
    return [
        F.xxhash64(
            F.lit(salt),
            *(
                F.when(width > offset, F.col(column)[start + offset])
                for offset in range(max_width)
            ),
        )
        for salt, column in enumerate(("words", "template"))
    ]


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index every window of every item by its word hash and, if the template is distinctive, by its template hash."""
    items = canonicalize(
        benchmark.select(
            "item_id", F.xxhash64("text").alias("item_hash"), "text"
        ).distinct()
    )
    items = items.where(
        (F.size("words") >= config.min_item_words) & (F.col("words")[0] != "")
    )
    windows = _explode_window_starts(
        items.withColumn("width", F.least(F.size("words"), F.lit(config.window)))
    )
    is_slot = F.transform(
        _slice_window("template"), lambda token: token.startswith("<")
    )
    num_slots = F.size(F.filter(is_slot, lambda flag: flag))
    word_hash, template_hash = _window_hashes(config.window)
    # A template that is almost all slots would match any numeric table or list of names.
    is_distinctive = (num_slots > 0) & (F.col("width") - num_slots >= 3)
    return windows.select(
        F.explode(
            F.when(is_distinctive, F.array(word_hash, template_hash)).otherwise(
                F.array(word_hash)
            )
        ).alias("key"),
        "item_id",
        "item_hash",
        F.size("words").alias("item_size"),
        F.col("start").alias("item_start"),
        _slice_window("words").alias("item_words"),
        is_slot.alias("is_slot"),
    )


def _find_alignments(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Collect matched item positions (``places``) per document, item and shift. The item's length bounds each array."""
    word_pairs = F.arrays_zip(
        F.col("item_words").alias("old"), F.col("words").alias("new")
    )
    slots = F.filter(word_pairs, lambda _, i: F.col("is_slot")[i])
    positions = F.sequence("item_start", F.col("item_start") + F.size("words") - 1)
    verbatim_positions = F.when(F.col("words") == F.col("item_words"), positions)
    shift = (F.col("start") - F.col("item_start")).alias("shift")
    alignments = matches.groupBy(
        *DOC_KEY_COLUMNS, "item_id", "item_hash", "item_size", shift
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
        F.array_distinct(F.flatten(F.collect_set(positions))).alias("places"),
        F.array_distinct(F.flatten(F.collect_set(verbatim_positions))).alias("copied"),
    )
    num_distinct_values = F.least(
        F.size(F.array_distinct("slots.old")), F.size(F.array_distinct("slots.new"))
    )
    is_consistent = (
        F.coalesce(F.try_divide(num_distinct_values, F.size("slots")), F.lit(1.0))
        >= min_consistency
    )
    return alignments.withColumns(
        {
            "places": F.when(is_consistent, F.col("places")).otherwise(F.col("copied")),
            "reparameterised": is_consistent
            & F.exists("slots", lambda slot: slot["old"] != slot["new"]),
        }
    )
