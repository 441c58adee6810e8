"""DuckDB SQL equivalents of the jobs in ``statements``."""

from feedwright.dispensing.tables_sql import TIMED_LINES_CTE

LARGE_LINES_BY_PATIENT = """
SELECT patient_id AS PATIENT_ID, count(*) AS LINE_COUNT, count(DISTINCT order_id) AS ORDER_COUNT,
       sum(sales_amount)::DECIMAL(28, 2) AS TOTAL_SALES
FROM order_lines WHERE region = 'Tarn''s Reach' AND sales_amount >= 100 GROUP BY ALL
"""

UNFINISHED_AND_REFUNDED_BY_REGION = """
SELECT 2 AS statement_no, region, count(*) AS line_count, sum(sales_amount)::DECIMAL(28, 2) AS total_sales
FROM order_lines WHERE line_status IN ('OPEN', 'ON_HOLD') GROUP BY region
UNION ALL
SELECT 4, region, count(*), sum(sales_amount)::DECIMAL(28, 2) FROM order_lines WHERE sales_amount < 0 GROUP BY region
"""

HALF_YEAR_SALES_BY_PRODUCT = f"""
WITH {TIMED_LINES_CTE}
SELECT product_code AS group_value, count(*) AS line_count, sum(sales_amount)::DECIMAL(28, 2) AS total_sales,
       'run''42' AS report_run_id
FROM timed WHERE line_status <> 'CANCELLED' AND order_time >= '2023-10-01' AND order_time < '2024-04-01'
GROUP BY product_code
"""
