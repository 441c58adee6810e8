"""Analyst-written SQL queries against the order table."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from feedwright.dispensing.sales import parse_order_time
from feedwright.dispensing.tables import CLOCK, read_table
from feedwright.operators.cleaning import union_batches_with_label
from feedwright.operators.sql import run_sql, run_statements, run_template, views
from feedwright.plans.reports import period_at

LARGE_LINES_BY_PATIENT = """
SELECT patient_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(sales_amount) AS total_sales
FROM dispensing_order_lines
WHERE region = :region AND sales_amount >= :least_amount
GROUP BY patient_id
"""

WATCHED_LINES_BY_REGION = """
SELECT region, count(*) AS line_count, sum(sales_amount) AS total_sales FROM watched_lines GROUP BY region
"""
UNFINISHED_THEN_REFUNDED = (
    """CREATE OR REPLACE TEMPORARY VIEW watched_lines AS
       SELECT * FROM dispensing_order_lines WHERE line_status IN ('OPEN', 'ON_HOLD')""",
    WATCHED_LINES_BY_REGION,
    """CREATE OR REPLACE TEMPORARY VIEW watched_lines AS
       SELECT * FROM dispensing_order_lines WHERE sales_amount < 0""",
    WATCHED_LINES_BY_REGION,
    "DROP VIEW watched_lines",
)

SALES_TEMPLATE = """
SELECT %GROUP% AS group_value, count(*) AS line_count, sum(sales_amount) AS total_sales,
       %REPORT_RUN_ID% AS report_run_id
FROM dispensing_order_lines
WHERE (%FILTER%) AND order_time BETWEEN %DATESTART% AND %DATEEND%
  -- The same bounds once more on the unparsed text, where they let the scan skip row groups.
  AND order_date >= date_format(%DATESTART%, 'yyyyMMdd') AND order_date < date_format(%DATEEND%, 'yyyyMMdd') || '24'
GROUP BY %GROUP%
"""
# Report defaults, followed by one recipient's overrides. Overriding a built-in token has no effect.
SALES_TOKENS = (
    ("%GROUP%", "region"),
    ("%FILTER%", "line_status <> 'CANCELLED'"),
    ("%GROUP%", "product_code"),
    ("%DATESTART%", "'2000-01-01'"),
)


def sql_with_parameters(
    spark: SparkSession,
    data_dir: str,
    region: str = "Tarn's Reach",
    min_amount: Decimal = Decimal("100.00"),
) -> DataFrame:
    """Aggregate a region's order lines of at least ``min_amount`` by patient, with upper-case column names."""
    with views(dispensing_order_lines=read_table(spark, data_dir, "order_lines")):
        parameters = {"region": region, "least_amount": min_amount}
        return run_sql(spark, LARGE_LINES_BY_PATIENT, parameters, upper_case=True)


def sql_statement_batch(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str] = UNFINISHED_THEN_REFUNDED,
) -> DataFrame:
    """Run SQL statements in order and union their results. The default summarises unfinished lines, then refunds."""
    with views(dispensing_order_lines=read_table(spark, data_dir, "order_lines")):
        results = run_statements(spark, statements)
    return union_batches_with_label(
        {
            statement_no: df
            for statement_no, df in enumerate(results, start=1)
            if df.columns
        },
        "statement_no",
    )


def templated_report_query(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = CLOCK,
    tokens: Sequence[tuple[str, str]] = SALES_TOKENS,
    run_id: str = "run'42",
) -> DataFrame:
    """Run the sales template for the last completed half-year, with the grouping and filter set by ``tokens``."""
    lines_df = read_table(spark, data_dir, "order_lines").withColumn(
        "order_time", parse_order_time()
    )
    with views(dispensing_order_lines=lines_df):
        return run_template(
            spark, SALES_TEMPLATE, tokens, period_at(spark, "half_year", clock), run_id
        )
