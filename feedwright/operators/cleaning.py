"""Data cleaning: null normalization, type casting, column renaming, and batch unions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedwright.definitions.datasets import Field
from feedwright.functions.columns import column, without_codegen
from feedwright.functions.times import parse_compact_or_spaced_time, format_timestamp
from feedwright.functions.values import (
    TYPE_PATTERNS,
    blank_as_null,
    nan_as_null,
    tokens_as_null,
)


def nans_to_null(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace NaN with null in the given columns."""
    return _transform_columns(df, col_names, nan_as_null)


def blanks_to_null(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace empty strings and NaN with null in the given columns."""
    return _transform_columns(df, col_names, blank_as_null)


def normalize_nulls(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace null tokens and NaN with null in the given columns."""
    return _transform_columns(df, col_names, tokens_as_null)


def cast_field(field: Field, raw_value: Column) -> Column:
    """Cast a string column, whose syntax has already been validated, to the field's type."""
    if field.time_format:
        # Only the time-zone-aware parser has a try_ variant, and it would shift times that fall in a DST gap.
        pattern = F.lit(field.time_format)
        is_parseable = F.try_to_timestamp(raw_value, pattern).isNotNull()
        return F.when(is_parseable, F.to_timestamp_ntz(raw_value, pattern)).cast(
            field.spark_type
        )
    return raw_value.try_cast(field.spark_type)


def parse_field(field: Field, raw_value: Column) -> Column:
    """Parse an unvalidated string column as the field's type. Invalid values become null."""
    if field.data_type in TYPE_PATTERNS:
        return F.when(
            raw_value.rlike(TYPE_PATTERNS[field.data_type]),
            cast_field(field, raw_value),
        )
    return cast_field(field, raw_value)


def collect_matching_labels(conditions: Iterable[tuple[Column, str]]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    labels = F.array(*(F.when(condition, label) for condition, label in conditions))
    return F.array_compact(labels.cast("array<string>"))


def cast_leniently(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast string columns to their declared types without rejecting any rows.

    A value that fails to cast becomes null, and its column is listed in ``bad_columns``. A timestamp without a
    format may be compact or spaced, and is returned as a yyyy-MM-dd HH:mm:ss string.
    """
    parsed_cols = {}
    for field in fields:
        raw_value = column(field.col_name)
        if field.data_type == "timestamp" and field.spark_type == "string":
            parsed_cols[field.col_name] = format_timestamp(
                parse_compact_or_spaced_time(raw_value)
            )
        elif field.spark_type != "string":
            parsed_cols[field.col_name] = parse_field(field, raw_value)
    not_null_flags = F.struct(
        *(column(name).isNotNull().alias(name) for name in parsed_cols)
    )
    bad_columns = collect_matching_labels(
        (F.col("_given")[name] & column(name).isNull(), name) for name in parsed_cols
    )
    return (
        normalize_nulls(df, [field.col_name for field in fields])
        .withColumns({"_given": without_codegen(not_null_flags), **parsed_cols})
        .withColumn("bad_columns", bad_columns)
        .drop("_given")
    )


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it only once even if a filter on it follows.

    Predicate pushdown would duplicate the expression, but the optimizer cannot push the filter past a generator.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.explode(F.array(col_name))
    )


def rename_columns(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column, for example with ``str.upper``. Raises ``ValueError`` on a case-insensitive collision."""
    new_names = [rename_fn(name) for name in df.columns]
    if len({name.lower() for name in new_names}) < len(new_names):
        raise ValueError(f"Column names must differ in more than case: {new_names}")
    return df.toDF(*new_names)


def drop_columns(
    df: DataFrame, col_names: Iterable[str] = (), prefixes: Sequence[str] = ()
) -> DataFrame:
    """Drop columns by name or prefix, ignoring case."""
    if "" in prefixes:
        raise ValueError("An empty prefix would drop every column")
    lowercase_prefixes = tuple(prefix.lower() for prefix in prefixes)
    return df.drop(
        *col_names,
        *(name for name in df.columns if name.lower().startswith(lowercase_prefixes)),
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def union_batches_with_label(
    batches: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union batches like ``union_batches``, prepending a column that identifies each row's source batch."""
    return union_batches(
        df.select(F.lit(label).alias(label_col), "*") for label, df in batches.items()
    )


def _transform_columns(
    df: DataFrame,
    col_names: Iterable[str],
    transform_fn: Callable[[Column, DataType], Column],
) -> DataFrame:
    return df.withColumns(
        {
            name: transform_fn(column(name), df.schema[name].dataType)
            for name in col_names
        }
    )
