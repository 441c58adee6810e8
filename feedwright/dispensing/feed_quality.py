"""Validation, cleaning and profiling jobs for the branch order feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.definitions.datasets import Dataset, Field
from feedwright.dispensing.tables import ORDER_COLUMNS, read_branch_feed, read_table
from feedwright.operators import quality
from feedwright.operators.cleaning import cast_leniently
from feedwright.operators.expectations import with_expected_amount
from feedwright.operators.hooks import FileRows, Split
from feedwright.operators.profiling import profile_columns, compute_quantiles
from feedwright.sinks.staging import StagedBatch, store_rows
from feedwright.storage.lake import Lake
from feedwright.storage.scratch import checkpoint

# An amount that differs from the expected value by more than this factor is probably in the wrong unit.
OUTLIER_FACTOR = 5


def quality_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass all quality rules, cast to their declared types and deduplicated within each file."""
    rows, dataset = read_branch_feed(spark, data_dir)
    return quality.get_valid_rows(quality.validate_rows(rows, dataset), dataset)


def quarantine_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows with their raw values and all failure reasons, partitioned by source file."""
    rows, dataset = read_branch_feed(spark, data_dir)
    batch = StagedBatch(Lake.in_scratch(spark), dataset)
    quarantined_df = checkpoint(
        quality.get_quarantined_rows(quality.validate_rows(rows, dataset))
    )
    store_rows(batch.quarantined, quarantined_df, folders=["file_name"])
    return quarantined_df


def quality_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed rows per file and quality rule."""
    return quality.summarize_rule_failures(*read_branch_feed(spark, data_dir))


def clean_and_cast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all rows to their declared types without rounding amounts, and list the columns that failed to cast."""
    rows, dataset = read_branch_feed(spark, data_dir)
    return cast_leniently(
        rows.drop("modified_at"),
        [replace(field, stored_as=None) for field in dataset.column_defs],
    )


def custom_quality_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the files as text and return each row's pass/fail result.

    Rows are validated with the ``amounts_agree`` hook instead of the declared rules.
    """
    dataset = Dataset(
        dataset="branch_order_text",
        provider="BRANCH",
        target_schema="DISPENSING",
        target_table="ORDER_LINE_TEXT",
        source_path="branch/outbound/",
        column_defs=tuple(Field(name) for name in ORDER_COLUMNS),
        quality_hook=amounts_agree,
    )
    validated_df, _ = _stage(read_table(spark, data_dir, "feed_rows"), dataset)
    return validated_df.select("file_name", "row_no", "line_id", "passed")


def custom_transform_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each file's valid rows with the ``orders_of_file`` hook, then stage and return the result."""
    rows, dataset = read_branch_feed(spark, data_dir)
    _, batch = _stage(rows, replace(dataset, transform_hook=orders_of_file))
    return batch.clean.read().drop("row_no")


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's nulls, maximum length and approximate distinct count to help define the feed schema."""
    return profile_columns(read_table(spark, data_dir, "feed_rows"), ORDER_COLUMNS)


def approx_rule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1st, 50th and 99th percentiles of loaded amounts per category as candidate range rule bounds."""
    quantiles = {"low_amount": 0.01, "median_amount": 0.5, "high_amount": 0.99}
    return compute_quantiles(
        read_table(spark, data_dir, "order_lines"),
        ["product_category"],
        "sales_amount",
        quantiles,
    )


def learn_expected_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid row's amount with an estimate from loaded orders, and flag likely unit errors."""
    scored_df = with_expected_amount(
        quality_clean_rows(spark, data_dir),
        read_table(spark, data_dir, "order_lines"),
        product="product_code",
        quantity="quantity",
        amount="sales_amount",
    )
    amount = F.col("sales_amount")
    expected = F.col("expected_amount")
    is_outlier = (amount > expected * OUTLIER_FACTOR) | (
        amount < expected / OUTLIER_FACTOR
    )
    return scored_df.select(
        "file_name", "row_no", amount, expected, is_outlier.alias("suspect")
    )


def amounts_agree(rows: FileRows) -> Split:
    """Quality hook that rejects rows whose ``line_id`` has conflicting amounts within the same file."""
    amount = F.coalesce("sales_amount", F.lit(""))
    flagged_rows = rows.with_totals(
        ["line_id"], contradicted=F.min(amount) != F.max(amount)
    )
    has_conflict = F.col("line_id").isNotNull() & F.col("contradicted")
    reason = F.array(F.lit("line_id has several values of sales_amount"))
    return Split(
        passed=flagged_rows.where(~has_conflict),
        failed=flagged_rows.where(has_conflict).with_columns(failed_checks=reason),
    )


def orders_of_file(lines: FileRows) -> FileRows:
    """Transform hook that aggregates a file's lines by order and adds each order's share of the file's sales."""
    orders = lines.aggregate(
        ["order_id"], line_count=F.count("*"), order_amount=F.sum("sales_amount")
    )
    share = F.try_divide(
        F.col("order_amount").cast("double"), F.col("file_amount").cast("double")
    )
    return (
        orders.with_totals(file_amount=F.sum("order_amount"))
        .with_columns(file_share=share)
        .drop("file_amount")
    )


def _stage(rows: DataFrame, dataset: Dataset) -> tuple[DataFrame, StagedBatch]:
    validated_df = checkpoint(quality.validate_rows(rows, dataset))
    batch = StagedBatch(Lake.in_scratch(rows.sparkSession), dataset)
    batch.write(
        quality.get_valid_rows(validated_df, dataset),
        quality.get_quarantined_rows(validated_df),
    )
    return validated_df, batch
