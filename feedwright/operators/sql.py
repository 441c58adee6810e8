"""Run user-defined SQL: parameterized statements, statement batches and report templates."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedwright.functions.periods import Period
from feedwright.functions.times import moment
from feedwright.operators.cleaning import rename_columns
from feedwright.storage.scratch import checkpoint

# Tokens available in every report template, mapped to their SQL parameter names.
BUILT_IN_TOKENS = {
    "%DATESTART%": "period_start",
    "%DATEEND%": "period_end",
    "%REPORT_RUN_ID%": "report_run_id",
}


@contextmanager
def views(**tables: DataFrame) -> Iterator[None]:
    """Register DataFrames as temp views within the block. Results created inside it remain valid after it exits."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name, df in tables.items():
            df.sparkSession.catalog.dropTempView(name)


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
    *,
    upper_case: bool = False,
) -> DataFrame:
    """Run a statement with ``:named`` or ``?`` parameters. Parameters are bound as values and need no escaping."""
    if isinstance(parameters, Mapping):
        parameters = {name: _bound(value) for name, value in parameters.items()}
    elif parameters is not None:
        parameters = [_bound(value) for value in parameters]
    result_df = spark.sql(statement, args=parameters)
    return rename_columns(result_df, str.upper) if upper_case else result_df


def run_statements(spark: SparkSession, statements: Iterable[str]) -> list[DataFrame]:
    """Run statements in order and return one result for each, stopping at the first failure.

    Each result is materialized before the next statement starts, so later statements cannot change it.
    """
    results = []
    for statement_number, statement in enumerate(statements, start=1):
        try:
            result_df = spark.sql(statement)
            results.append(checkpoint(result_df) if result_df.columns else result_df)
        except Exception as exc:
            exc.add_note(f"in statement {statement_number} of the batch")
            raise
    return results


def run_template(
    spark: SparkSession,
    template: str,
    tokens: Iterable[tuple[str, str]],
    period: Period,
    run_id: str,
) -> DataFrame:
    """Run a report's SQL template for one period.

    ``tokens`` are substituted as raw SQL; if a token is repeated, its last entry is used. The built-in tokens
    cannot be overridden, and are bound as parameters.
    """
    built_in_tokens = [
        (token, f":{parameter}") for token, parameter in BUILT_IN_TOKENS.items()
    ]
    for token, sql in (
        *built_in_tokens,
        *_filter_custom_tokens(tokens),
        *built_in_tokens,
    ):
        template = template.replace(token, sql)
    return run_sql(
        spark,
        template,
        {
            "period_start": period.start,
            "period_end": period.end,
            "report_run_id": run_id,
        },
    )


def _filter_custom_tokens(tokens: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    return [
        (token, str(sql))
        for token, sql in dict(tokens).items()
        if token not in BUILT_IN_TOKENS
    ]


def _bound(value: Any) -> Any:
    return (
        moment(value) if isinstance(value, datetime) and value.tzinfo is None else value
    )
