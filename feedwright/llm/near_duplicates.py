"""Detect near-duplicate documents by the exact Jaccard similarity of their word shingles.

Documents with identical shingles are collapsed into one set, and sets with too many exclusive shingles to reach the
threshold are pruned. The remaining candidates go through the token-group similarity join. There are no false negatives,
barring 64-bit hash collisions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import column
from feedwright.llm.components import connected_components
from feedwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_doc_key_and_text,
    doc_key_exprs,
    low_footprint_conf,
    semi_join_documents,
    internal_column_name,
    anti_join_documents,
)
from feedwright.llm.shingles import (
    count_exclusive_shingles,
    with_set_ids,
    with_shingles,
)
from feedwright.llm.token_groups import TokenGroupJoin
from feedwright.storage.scratch import materialize, passing_folder


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for two documents to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100"
            )


def find_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``text_hash`` and ``is_first`` for each row of ``docs``.

    ``component_id`` is the smallest ID in the connected component, and ``is_first`` marks that canonical document. Null
    IDs sort last, and ties are broken by text hash. The similarity threshold is inclusive. Texts that are null or have
    no words never match. Empty input produces an empty result.
    """
    with low_footprint_conf(docs.sparkSession), passing_folder(
        docs.sparkSession, "near-duplicates"
    ) as scratch_dir:
        documents, shingle_sets, candidates = _prepare_shingle_sets(
            docs, config, scratch_dir
        )
        edges = TokenGroupJoin(config.percent, scratch_dir).connecting_links(candidates)
        roots = connected_components(edges, scratch_dir).withColumnRenamed(
            "node", "set_id"
        )
        sets_with_roots = shingle_sets.join(roots, "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
        canonical_docs = materialize(
            sets_with_roots.groupBy("root").agg(F.min("first").alias("first")),
            scratch_dir,
        )
        canonical_docs = sets_with_roots.select("set_id", "root").join(
            canonical_docs, "root"
        )
        canonical_key = F.coalesce("first", _canonical_order())
        return materialize(
            documents.join(canonical_docs, "set_id", "left").select(
                "doc_id",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                "text_hash",
                (canonical_key == _canonical_order()).alias("is_first"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's set. Exact duplicates are not expanded.

    The pairs have ``set_id`` values in ``left`` and ``right``. Documents are handled as in ``find_components`` and have
    ``doc_id``, ``text_hash``, ``set_id``, ``n_shingles`` and ``n_links``, the number of other rows they match. The pair
    count grows quadratically with the near duplicates of a text, so prefer ``find_components`` if clusters are enough.
    """
    with low_footprint_conf(docs.sparkSession), passing_folder(
        docs.sparkSession, "near-duplicates"
    ) as scratch_dir:
        documents, shingle_sets, candidates = _prepare_shingle_sets(
            docs, config, scratch_dir
        )
        pairs = materialize(
            TokenGroupJoin(config.percent, scratch_dir).links(candidates)
        )
        neighbors = pairs.selectExpr(
            "stack(2, left, right, right, left) AS (own, set_id)"
        ).join(shingle_sets, "set_id")
        partial_counts = neighbors.select("own", "rows").union(
            shingle_sets.select("set_id", F.col("rows") - 1)
        )
        link_counts = partial_counts.groupBy(F.col("own").alias("set_id")).agg(
            F.sum("rows").alias("n_links")
        )
        docs_with_counts = documents.join(link_counts, "set_id", "left").select(
            *documents.columns, "n_links"
        )
        return pairs, materialize(docs_with_counts.fillna({"n_links": 0}))


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per ``find_components`` cluster: the canonical document, with all its columns."""
    key_counts = components.groupBy(*DOC_KEY_COLUMNS, "is_first").count()
    duplicate_keys = materialize(key_counts.where("count > 1 OR NOT is_first"))
    unique_docs = anti_join_documents(docs, duplicate_keys.select(*DOC_KEY_COLUMNS))
    repeated_canonical_keys = duplicate_keys.where("is_first").select(*DOC_KEY_COLUMNS)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    row_struct = F.struct(*map(column, docs.columns))
    row_col = internal_column_name("row")
    duplicate_groups = semi_join_documents(docs, repeated_canonical_keys).groupBy(
        *doc_key_exprs().values()
    )
    return unique_docs.union(
        duplicate_groups.agg(
            F.min_by(row_struct, F.to_json(row_struct)).alias(row_col)
        ).select(f"{row_col}.*")
    )


def _canonical_order() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), *DOC_KEY_COLUMNS)


def _prepare_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, scratch_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set ID, the non-empty shingle sets, and the shingles of the candidate sets after pruning."""
    documents = materialize(
        with_set_ids(select_doc_key_and_text(docs), config.words), scratch_dir
    )
    shingle_sets = documents.where("n_shingles > 0").groupBy("set_id")
    shingle_sets = shingle_sets.agg(
        F.max("n_shingles").alias("size"),
        F.min(_canonical_order()).alias("first"),
        F.count("*").alias("rows"),
    )
    shingle_sets = materialize(shingle_sets, scratch_dir)

    exclusive_counts = count_exclusive_shingles(
        docs, config.words, documents.select(F.sum("n_shingles")).first()[0] or 0
    )
    sets_with_counts = shingle_sets.join(
        exclusive_counts.groupBy("set_id").agg(F.sum("private").alias("private")),
        "set_id",
        "left",
    )
    is_candidate = 100 * (
        F.col("size") - F.coalesce("private", F.lit(0))
    ) >= config.percent * F.col("size")
    candidate_keys = materialize(
        sets_with_counts.where(is_candidate).select(
            *(f"first.{name}" for name in DOC_KEY_COLUMNS)
        ),
        scratch_dir,
    )
    candidates = with_shingles(
        semi_join_documents(docs.select("doc_id", "text"), candidate_keys), config.words
    )
    return (
        documents,
        shingle_sets,
        materialize(candidates.drop("doc_id").dropDuplicates(["set_id"]), scratch_dir),
    )
