"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables, which it never modifies.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text) and ``embeddings`` (vec_id, embedding). Documents reported as ``held_out`` are excluded from classifier training,
so they can be used to measure accuracy.
"""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.chunk_dedup import remove_duplicate_passages
from feedwright.llm.decontamination import find_benchmark_matches, flag_contaminated
from feedwright.llm.impact_search import quantize_embeddings, top_inner_products
from feedwright.llm.language import fit_language_model, identify_languages
from feedwright.llm.mixing import MixConfig, Source, plan_mix
from feedwright.llm.near_duplicates import find_components
from feedwright.llm.pretokens import tokenizer_path
from feedwright.llm.quality import fit_quality_network, score_quality
from feedwright.llm.token_counts import count_tokens
from feedwright.llm.token_files import TokenFiles
from feedwright.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from feedwright.storage.scratch import new_scratch_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.3


def _cyclic_weights(sources: Sequence[Source]) -> list[float]:
    return list(islice(cycle((5, 2, 1)), len(sources)))


RECIPE = MixConfig(_cyclic_weights, budget=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words ``taken`` per document for a mix 1.5 times the corpus size, with at most two copies of each."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), RECIPE)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document ID."""
    return find_components(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read them back and return per-document checksums."""
    return write_token_files(read_table(spark, data_dir, "documents")).checksums()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scores = score_quality(
        docs,
        fit_quality_network(
            docs, read_table(spark, data_dir, "labels").where(~held_out)
        ),
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _prediction_column(QUALITY_THRESHOLD),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner product neighbors of every 50th embedding, with components quantized to 1/256."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability.

    ``predicted`` uses a global threshold, while ``rejected`` uses the threshold for the document's language.
    """
    predictions = classify_document_toxicity(
        read_table(spark, data_dir, "documents"), data_dir
    )
    held_out = _in_toxicity_fold().alias("held_out")
    return predictions.select(
        "doc_id",
        held_out,
        "score",
        _prediction_column(DEFAULT_THRESHOLD),
        "threshold",
        "rejected",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occurred earlier in the corpus, and report how much was removed from each document."""
    return remove_duplicate_passages(read_table(spark, data_dir, "documents"))


def classify_document_toxicity(docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify the toxicity of ``docs``, training on two thirds of the labels."""
    return classify_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(~_in_toxicity_fold()),
    )


def write_token_files(docs: DataFrame, location: str | None = None) -> TokenFiles:
    """Write ``docs`` as token files to ``location``, which defaults to a new folder in the shared scratch directory."""
    files = TokenFiles(
        docs.sparkSession, location or new_scratch_folder(docs.sparkSession, "tokens")
    )
    files.write(docs, tokenizer_path(TRAINING_TOKENIZER), END_ID)
    return files


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document's ID hashes to the given fold. Documents with a null ID belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _in_toxicity_fold() -> Column:
    return _in_fold(1, of=3)


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
