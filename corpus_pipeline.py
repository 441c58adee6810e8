"""Pipeline that turns raw documents into token files for training.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns rows from its input with the schema unchanged. See each
stage's operator for how it handles nulls, empty text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from feedwright.llm.corpus import low_footprint_conf
from feedwright.llm.decontamination import drop_contaminated, find_benchmark_matches
from feedwright.llm.jobs import (
    RECIPE,
    classify_document_toxicity,
    read_table,
    write_token_files,
)
from feedwright.llm.mixing import apply_mix, plan_mix
from feedwright.llm.near_duplicates import find_components, drop_near_duplicates
from feedwright.llm.toxicity import drop_toxic
from feedwright.storage.scratch import materialize, passing_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's threshold. Keeps all if there are no toxic labels."""
    return drop_toxic(docs, classify_document_toxicity(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs, find_components(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Keeps all if the benchmark is empty."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate each document to match the target source weights. Duplicates keep their ID."""
    return apply_mix(docs, plan_mix(docs, RECIPE))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write token IDs for every row, including duplicates, then read back each row's position and checksum."""
    return write_token_files(docs, location).checksums()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result as Parquet.

    Token files are written to ``location``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with low_footprint_conf(spark), passing_folder(
        spark, "corpus-pipeline"
    ) as temp_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return final_stage(spark, docs, sf_dir, location)
