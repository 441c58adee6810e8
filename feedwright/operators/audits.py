"""Audits of delivered and loaded data: duplicate files, duplicate keys, and reconciliation against the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import column
from feedwright.operators.cleaning import collect_matching_labels
from feedwright.operators.joins import Lookup
from feedwright.storage.scratch import checkpoint


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return non-empty files whose ``source`` bytes duplicate an earlier file in the same ``dataset``.

    Each row includes the name of the earliest such file. Only names and checksums are shuffled.
    """
    checksum = F.sha2("source", 256).alias("sha256")
    checksums_df = checkpoint(
        files_df.where(F.col("size_bytes") > 0).select(
            "dataset", "file_name", "modified_at", checksum
        )
    )
    content_key = ["dataset", "sha256"]
    first_file_name = F.min(F.struct("modified_at", "file_name"))["file_name"].alias(
        "first_file_name"
    )
    originals_lookup = Lookup(
        checksums_df.groupBy(content_key)
        .agg(first_file_name, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates_df = originals_lookup.attach(
        checksums_df, content_key, "inner", columns=["first_file_name"]
    )
    return duplicates_df.where(F.col("file_name") != F.col("first_file_name"))


def find_duplicate_keys(
    target_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate non-null keys with their counts of rows, distinct versions and source files.

    A first pass over the key column finds the duplicates, so only their rows are shuffled at full width.
    """
    duplicate_keys_df = (
        target_df.where(column(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .select(key)
    )
    return (
        Lookup(duplicate_keys_df)
        .matching(target_df, [key])
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*map(column, compare_cols))).alias(
                "version_count"
            ),
            F.count_distinct("source_data").alias("file_count"),
            F.min("inserted_on").alias("first_inserted_on"),
        )
    )


def reconcile(
    expected_df: DataFrame, target_df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Compare each row of ``expected_df``, which must be unique by key, with all target rows for that key.

    Returns the key, the columns of ``expected_df`` that are not compared, ``target_rows``, an ``outcome``
    of missing, same or different, and ``changed_columns``. Comparisons are null-safe.
    """
    compare_cols = [name for name in compare_cols if name != key]
    passthrough_cols = [
        name for name in expected_df.columns if name not in (key, *compare_cols)
    ]
    expected_lookup = Lookup(expected_df)
    joined_df = expected_lookup.attach(
        target_df,
        [key],
        "inner",
        columns=[F.struct(*map(column, compare_cols)).alias("_wanted")],
    )
    diff_conditions = (
        (F.bool_or(~column(name).eqNullSafe(F.col("_wanted")[name])), name)
        for name in compare_cols
    )
    matched_df = joined_df.groupBy(key).agg(
        F.count("*").alias("target_rows"),
        collect_matching_labels(diff_conditions).alias("changed"),
    )
    outcome = (
        F.when(F.col("changed").isNull(), "missing")
        .when(F.size("changed") == 0, "same")
        .otherwise("different")
    )
    return (
        expected_lookup.rows.select(key, *passthrough_cols)
        .join(matched_df, key, "left")
        .select(
            key,
            *passthrough_cols,
            F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
            outcome.alias("outcome"),
            F.coalesce("changed", F.array()).alias("changed_columns"),
        )
    )
