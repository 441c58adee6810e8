"""Helpers for referencing and combining columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, even if it contains dots or spaces. A Column is returned unchanged."""
    return F.col(quote_identifier(name)) if isinstance(name, str) else name


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def create_literal_df(spark: SparkSession, structs: Iterable[Column]) -> DataFrame:
    """Create a DataFrame with one row per literal struct. Unlike ``createDataFrame``, this needs no Python tasks."""
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def without_codegen(expression: Column) -> Column:
    """Evaluate an expression outside whole-stage code generation. Intended for expressions over many columns.

    Whole-stage codegen emits a single Java method, and the JVM never JIT-compiles methods over 8,000 bytes, which
    makes them several times slower. Spark does not fuse operators that contain a higher-order function, and generates
    many small methods for them instead. The function added here evaluates to null, which ``greatest`` ignores.
    """
    return F.greatest(expression, F.expr("get(array_compact(array()), 0)"))


def switch_case(selector: Column, cases: dict[str, Column], label: str) -> Column:
    """Return the case matching ``selector``. Any other value fails the job with an "Unknown <label>" error."""
    (first_name, first_value), *remaining_cases = cases.items()
    case_expr = F.when(selector == first_name, first_value)
    for name, value in remaining_cases:
        case_expr = case_expr.when(selector == name, value)
    return case_expr.otherwise(
        F.raise_error(F.concat_ws(" ", F.lit(f"Unknown {label}:"), selector))
    )
