"""Single-pass data profiling using fixed-size sketches, so shuffle size does not grow with the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import column
from feedwright.operators.cleaning import normalize_nulls

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's null count (including null tokens), max length and approximate distinct count."""
    profiles = (
        F.struct(
            F.lit(name).alias("col_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column(name))).alias("null_count"),
            F.max(F.length(column(name))).cast("bigint").alias("max_length"),
            F.hll_sketch_estimate(F.hll_sketch_agg(column(name), _SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    )
    return (
        normalize_nulls(df, columns)
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
    )


def compute_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and approximate ``quantiles`` (keyed by output column) per group, ignoring nulls."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        df.where(column(value_col).isNotNull())
        .groupBy(*group_by)
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            *group_by,
            "value_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def count_distinct_by_period(
    df: DataFrame,
    group_by: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Return ``line_count`` and the approximate distinct count per group and calendar month, quarter and year.

    Distinct counts are not additive, but sketches can be merged, so the input is aggregated once by month
    and then rolled up.
    """
    periods = (
        F.struct(
            F.lit(unit).alias("frequency"), F.trunc("month", unit).alias("period_start")
        )
        for unit in ("month", "quarter", "year")
    )
    return (
        df.where(column(value_col).isNotNull())
        .groupBy(
            F.trunc(column(time_col).cast("date"), "month").alias("month"), *group_by
        )
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(value_col, _SKETCH_BITS).alias("sketch"),
        )
        .select("*", F.inline(F.array(*periods)))
        .groupBy("frequency", "period_start", *group_by)
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_col),
        )
    )
