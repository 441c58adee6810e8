"""Validate rows against a dataset's data quality rules and split them into valid and quarantined rows.

The input contains the ``file_columns`` that identify the source file, ``row_no``, and the dataset's raw columns.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedwright.definitions.datasets import (
    AUDIT_COLUMNS,
    INTERNAL_COLUMNS,
    Check,
    Dataset,
    Field,
)
from feedwright.functions.columns import all_of, column, without_codegen
from feedwright.functions.values import is_null_token, number
from feedwright.operators.cleaning import (
    blanks_to_null,
    cast_field,
    collect_matching_labels,
    nans_to_null,
    normalize_nulls,
    parse_field,
    union_batches,
    with_pushdown_barrier,
)
from feedwright.operators.hooks import FileRows

# Failure reasons recorded on quarantined rows, keyed by rule name.
REASON_TEMPLATES = {
    "not_null": "{column} is NULL",
    "is_numeric": "{column} has non-numeric values",
    "value_between": "{column} has values outside the range [{min_value}, {max_value}]",
    "greater_than": "{column} has values less than or equal to {min_value}",
    "less_than": "{column} has values greater than or equal to {max_value}",
    "match_regex": "{column} has values that do not match regex: {regex}",
}
TYPE_REASON = "{column} is not {data_type}"
HOOK_REASON = "failed the dataset's own check"

DEFAULT_FILE_COLUMNS = ("file_name",)


class RowCheck(NamedTuple):
    """A row-level validation check. ``passes`` never evaluates to null."""

    col_name: str
    rule_name: str
    passes: Column
    reason: str


def passes(check: Check, value: Column) -> Column:
    """Return whether a value passes a check. Nulls fail every check, and non-numeric values fail numeric checks."""
    text = value.cast("string")
    match check.rule_name:
        case "not_null":
            condition = value.isNotNull()
        case "is_numeric":
            condition = number(text).isNotNull()
        case "value_between":
            condition = number(text).between(
                float(check.min_value), float(check.max_value)
            )
        case "greater_than":
            condition = number(text) > float(check.min_value)
        case "less_than":
            condition = number(text) < float(check.max_value)
        case "match_regex":
            condition = text.rlike(check.regex)
    return F.coalesce(condition, F.lit(False))


def validate_rows(
    df: DataFrame, dataset: Dataset, file_columns: Sequence[str] = DEFAULT_FILE_COLUMNS
) -> DataFrame:
    """Add a ``passed`` flag and ``failed_checks``, which lists the failure reasons of each invalid row.

    If the dataset has checks, identical rows within a file are deduplicated, keeping the last ``row_no`` and
    recording the count in ``copies``. If it has a ``quality_hook``, a function from ``FileRows`` to a ``Split``,
    the hook replaces the checks. In both cases, values must also be castable to their declared types.
    """
    df = _normalize_for_checks(df, dataset, file_columns)
    data_columns = get_data_columns(df, file_columns)
    default_copies = F.lit(1).cast("bigint")
    if dataset.quality_hook:
        df = _apply_quality_hook(df, dataset, file_columns).withColumn(
            "copies", default_copies
        )
        return _with_validation_result(
            df, dataset, F.col("failed_checks").isNull(), F.col("failed_checks")
        )
    checks = list(build_rule_checks(dataset))
    if checks:
        grouped = df.groupBy(*file_columns, *map(column, data_columns))
        df = grouped.agg(F.max("row_no").alias("row_no"), F.count("*").alias("copies"))
    else:
        df = df.withColumn("copies", default_copies)
    df = df.select(*file_columns, "row_no", *map(column, data_columns), "copies")
    return _with_validation_result(
        df, dataset, all_of(check.passes for check in checks), _failure_reasons(checks)
    )


def get_valid_rows(
    validated_df: DataFrame,
    dataset: Dataset,
    file_columns: Sequence[str] = DEFAULT_FILE_COLUMNS,
) -> DataFrame:
    """Return the valid rows, cast to their declared types and passed through the ``transform_hook``, if any."""
    valid_df = validated_df.where("passed").drop("copies", "passed", "failed_checks")
    casts = {
        field.working_name: cast_field(field, column(field.working_name))
        for field in _get_fields_to_cast(valid_df, dataset)
    }
    typed_df = normalize_nulls(
        valid_df, get_data_columns(valid_df, file_columns)
    ).withColumns(casts)
    if dataset.transform_hook is None:
        return typed_df
    transformed_df = dataset.transform_hook(FileRows(typed_df, file_columns)).frame
    if "row_no" not in transformed_df.columns:
        raise ValueError(
            f"The transform hook of {dataset.dataset} lost row_no, which tells a key's last row"
        )
    return normalize_nulls(
        transformed_df, get_data_columns(transformed_df, file_columns)
    )


def get_quarantined_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and ``failed_checks``."""
    return validated_df.where(F.col("failed_checks").isNotNull()).drop(
        "copies", "passed"
    )


def count_validation_results(
    validated_df: DataFrame, file_columns: Sequence[str] = DEFAULT_FILE_COLUMNS
) -> DataFrame:
    """Return ``rows_read``, ``rows_staged`` and ``rows_quarantined`` for each non-empty file."""
    return validated_df.groupBy(*file_columns).agg(
        F.sum("copies").alias("rows_read"),
        F.count_if("passed").alias("rows_staged"),
        F.count_if(~F.col("passed")).alias("rows_quarantined"),
    )


def summarize_rule_failures(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the failure count (including duplicates) and first failing row for each file and declared check."""
    outcomes = (
        F.struct(
            F.lit(check.col_name).alias("col_name"),
            F.lit(check.rule_name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count(F.when(~check.passes, F.col("row_no"))).alias("rows_failed"),
            F.min(F.when(~check.passes, F.col("row_no"))).alias("first_failed_row"),
        )
        for check in build_rule_checks(dataset)
    )
    outcome_schema = "col_name string, rule_name string, rows_checked bigint, rows_failed bigint, first_failed_row bigint"
    by_file = _normalize_for_checks(df, dataset, DEFAULT_FILE_COLUMNS).groupBy(
        "file_name"
    )
    summary_df = by_file.agg(
        F.array(*outcomes).cast(f"array<struct<{outcome_schema}>>").alias("outcomes")
    )
    return summary_df.select("file_name", F.inline("outcomes"))


def build_rule_checks(dataset: Dataset) -> Iterator[RowCheck]:
    """Yield the dataset's declared checks, in column order and then rule order."""
    for field in dataset.column_defs:
        for check in field.checks:
            reason = REASON_TEMPLATES[check.rule_name].format(
                column=field.col_name, **vars(check)
            )
            yield RowCheck(
                field.col_name,
                check.rule_name,
                passes(check, column(field.working_name)),
                reason,
            )


def get_data_columns(df: DataFrame, file_columns: Sequence[str] = ()) -> list[str]:
    """Return the source file's columns, excluding the metadata columns added during ingestion."""
    return [
        name
        for name in df.columns
        if name not in (*AUDIT_COLUMNS, *INTERNAL_COLUMNS, *file_columns)
    ]


def _normalize_for_checks(
    df: DataFrame, dataset: Dataset, file_columns: Sequence[str]
) -> DataFrame:
    """Normalize missing values to null. Only Parquet distinguishes empty strings from null or can contain NaN."""
    if dataset.file_format.file_type == "parquet":
        return nans_to_null(df, get_data_columns(df, file_columns))
    data_columns = dataset.working_names
    return blanks_to_null(
        df.select(*file_columns, "row_no", *map(column, data_columns)), data_columns
    )


def _get_fields_to_cast(df: DataFrame, dataset: Dataset) -> list[Field]:
    """Return the fields read as strings but declared as another type. Parquet files keep their own types."""
    if dataset.file_format.file_type == "parquet":
        return []
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return [
        field
        for field in dataset.column_defs
        if field.spark_type != "string" and field.working_name in string_columns
    ]


def _build_type_checks(df: DataFrame, dataset: Dataset) -> Iterator[RowCheck]:
    for field in _get_fields_to_cast(df, dataset):
        text = column(field.working_name)
        is_castable = (
            text.isNull() | is_null_token(text) | parse_field(field, text).isNotNull()
        )
        reason = TYPE_REASON.format(column=field.col_name, data_type=field.data_type)
        yield RowCheck(field.col_name, field.data_type, is_castable, reason)


def _failure_reasons(checks: list[RowCheck]) -> Column:
    return collect_matching_labels((~check.passes, check.reason) for check in checks)


def _with_validation_result(
    df: DataFrame, dataset: Dataset, passes_rules: Column, rule_failures: Column
) -> DataFrame:
    """Add ``failed_checks`` and ``passed``.

    Type errors are reported only if all rules pass, and failure reasons are computed only for invalid rows.
    """
    type_checks = list(_build_type_checks(df, dataset))
    passes_type_checks = all_of(check.passes for check in type_checks)
    reasons = F.when(~passes_rules, rule_failures).when(
        ~passes_type_checks, _failure_reasons(type_checks)
    )
    validated_df = df.withColumn("failed_checks", without_codegen(reasons))
    return with_pushdown_barrier(
        validated_df, "passed", F.col("failed_checks").isNull()
    )


def _apply_quality_hook(
    df: DataFrame, dataset: Dataset, file_columns: Sequence[str]
) -> DataFrame:
    """Run the quality hook and union its passed and failed rows. ``failed_checks`` is null for passed rows."""
    split = dataset.quality_hook(FileRows(df, file_columns))
    failed_df = split.failed.frame
    reasons = F.array(F.lit(HOOK_REASON))
    if "failed_checks" in failed_df.columns:
        reasons = F.coalesce("failed_checks", reasons)
    input_cols = [column(name) for name in df.columns]
    return union_batches(
        [
            split.passed.frame.select(*input_cols),
            failed_df.select(*input_cols, reasons.alias("failed_checks")),
        ]
    )
