"""Count tokens per document without materializing its token IDs.

A text's token count is the sum of its pre-tokens' token counts. Each distinct pre-token in the corpus is therefore
tokenized once, and the resulting vocabulary is joined to the per-document pre-token frequencies. The most common
pre-tokens are hot keys that make up nearly all of that join, so they are broadcast and joined map-side, and only the
long tail is shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_doc_key_and_text,
    low_footprint_conf,
    map_batches,
    split_batches,
)
from feedwright.llm.pretokens import PreTokenizer
from feedwright.llm.spans import to_list_array, grouped_value_counts, group_sums
from feedwright.storage.scratch import materialize, passing_folder

_PIECE_BYTES, _PIECE_ROWS = 4 << 20, 10_000
_MAX_COMMON_TOKEN_BYTES = 32
_TAIL_FIELDS = ("pre_token", "frequency")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_limit: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_bytes`` (UTF-8) and ``n_tokens`` per document, adding no special tokens.

    Up to ``broadcast_limit`` pre-tokens of at most 32 bytes each are broadcast; the limit does not affect the result.
    Null and empty texts have no tokens. Repeated rows are deduplicated. An empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(PreTokenizer(tokenizer_file))
    with low_footprint_conf(spark), passing_folder(
        spark, "token-counts"
    ) as scratch_dir:
        vocab_df = materialize(_build_vocabulary(docs, tokenizer), scratch_dir)
        short_vocab_df = vocab_df.where(
            F.octet_length("pre_token") <= _MAX_COMMON_TOKEN_BYTES
        )
        common_vocab = (
            short_vocab_df.orderBy(F.desc("occurrences"))
            .limit(broadcast_limit)
            .select("pre_token", "pieces")
            .toArrow()
        )
        frequencies_df = _count_pre_tokens(
            select_doc_key_and_text(docs),
            tokenizer,
            spark.sparkContext.broadcast(common_vocab.combine_chunks()),
        )
        frequencies_df = materialize(
            frequencies_df.dropDuplicates(list(DOC_KEY_COLUMNS)), scratch_dir
        )

        tail_counts_df = (
            frequencies_df.select(*DOC_KEY_COLUMNS, F.inline("tail"))
            .join(vocab_df, "pre_token")
            .select(
                *DOC_KEY_COLUMNS,
                F.lit(0).alias("n_bytes"),
                (F.col("frequency") * F.col("pieces")).alias("n_tokens"),
            )
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("n_bytes", "n_tokens"))
        return materialize(
            frequencies_df.drop("tail")
            .unionByName(tail_counts_df)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(*sum_exprs)
        )


def _build_vocabulary(docs: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``occurrences``) and token count (``pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PIECE_BYTES, _PIECE_ROWS):
            distinct, indices, _ = _split_pre_tokens(tokenizer.value, batch["text"])
            yield pa.record_batch(
                {"pre_token": distinct, "occurrences": np.bincount(indices)}
            )

    @F.arrow_udf("long")
    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.count(pre_tokens))

    partial_counts_df = map_batches(
        docs.select("text"), count_occurrences, "pre_token string, occurrences long"
    )
    counts_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return counts_df.withColumn("pieces", count_subwords("pre_token"))


def _count_pre_tokens(
    df: DataFrame, tokenizer: Broadcast, common_vocab: Broadcast
) -> DataFrame:
    """Per row, return ``n_tokens`` for the pre-tokens in ``common_vocab`` and the frequencies of the rest as ``tail``."""

    def join_common_vocab(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PIECE_BYTES, _PIECE_ROWS):
            distinct, indices, offsets = _split_pre_tokens(
                tokenizer.value, batch["text"]
            )
            indices, frequencies, offsets = grouped_value_counts(indices, offsets)
            matched_counts = common_vocab.value["pieces"].take(
                pc.index_in(distinct, common_vocab.value["pre_token"])
            )
            token_counts = matched_counts.fill_null(-1).to_numpy()[indices]
            unmatched = np.flatnonzero(token_counts < 0)
            tail = pa.StructArray.from_arrays(
                [distinct.take(indices[unmatched]), frequencies[unmatched]],
                _TAIL_FIELDS,
            )
            new_columns = {
                "n_bytes": pc.binary_length(batch["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "n_tokens": group_sums(
                    frequencies * np.maximum(token_counts, 0), offsets
                ),
                "tail": to_list_array(tail, np.searchsorted(unmatched, offsets)),
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in DOC_KEY_COLUMNS}, **new_columns}
            )

    tail_type = "array<struct<pre_token: string, frequency: long>>"
    return map_batches(
        df,
        join_common_vocab,
        f"doc_id long, text_hash long, n_bytes long, n_tokens long, tail {tail_type}",
    )


def _split_pre_tokens(
    tokenizer: PreTokenizer, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts like ``PreTokenizer.split``, then normalize and deduplicate the pre-token dictionary."""
    raw_pre_tokens, indices, offsets = tokenizer.split(texts)
    normalized = tokenizer.normalize(raw_pre_tokens).dictionary_encode()
    return (
        normalized.dictionary.cast(pa.string()),
        normalized.indices.to_numpy()[indices],
        offsets,
    )
