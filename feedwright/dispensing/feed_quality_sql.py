"""DuckDB SQL equivalents of the jobs in ``feed_quality``."""

from feedwright.dispensing.tables_sql import (
    VALIDATED_FEED_CTES,
    FIELD_NAMES,
    FIELDS,
    ORDER_CHECKS,
    present,
    parse_timestamp_sql,
    cast_field_sql,
)

CLEAN_ROWS = f"WITH {VALIDATED_FEED_CTES} SELECT file_name, row_no, {FIELDS} FROM clean"

QUARANTINED_ROWS = f"""
WITH {VALIDATED_FEED_CTES} SELECT file_name, row_no, {FIELDS}, failed_checks FROM judged WHERE len(failed_checks) > 0
"""

FAILURES_BY_RULE = f"WITH {VALIDATED_FEED_CTES}" + " UNION ALL ".join(f"""
    SELECT file_name, '{name}' AS col_name, '{rule}' AS rule_name, count(*) AS rows_checked,
           count(*) FILTER (({predicate}) IS NOT TRUE) AS rows_failed,
           min(row_no) FILTER (({predicate}) IS NOT TRUE) AS first_failed_row
    FROM feed GROUP BY file_name
    """ for name, rule, predicate, _ in ORDER_CHECKS)

_NORMALIZED_ORDER_DATE = r"regexp_replace(order_date, '^(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)$', '\1\2\3\4\5\6')"
_LENIENT_CASTS = {name: cast_field_sql(name) for name in FIELD_NAMES} | {
    "order_date": f"strftime({parse_timestamp_sql(_NORMALIZED_ORDER_DATE)}, '%Y-%m-%d %H:%M:%S')"
}
_CAST_FAILURE_EXPRS = ", ".join(
    f"CASE WHEN {present(name)} IS NOT NULL AND {cast_expr} IS NULL THEN '{name}' END"
    for name, cast_expr in _LENIENT_CASTS.items()
)
LENIENTLY_CAST_ROWS = f"""
SELECT file_name, row_no, {", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _LENIENT_CASTS.items())},
       list_filter([{_CAST_FAILURE_EXPRS}], lambda name: name IS NOT NULL) AS bad_columns
FROM feed_rows
"""

AMOUNT_AGREEMENT = """
SELECT file_name, row_no, nullif(line_id, '') AS line_id,
       NOT EXISTS (
           SELECT 1 FROM feed_rows other
           WHERE other.file_name = own.file_name AND other.line_id = own.line_id AND own.line_id <> ''
           AND nullif(other.sales_amount, '') IS DISTINCT FROM nullif(own.sales_amount, '')
       ) AS passed
FROM feed_rows own
"""

ORDERS_BY_FILE = f"""
WITH {VALIDATED_FEED_CTES}
SELECT file_name, order_id, count(*) AS line_count, sum(sales_amount)::DECIMAL(28, 2) AS order_amount,
       sum(sales_amount)::DOUBLE / nullif(sum(sum(sales_amount)) OVER (PARTITION BY file_name), 0)::DOUBLE
           AS file_share
FROM clean GROUP BY file_name, order_id
"""
