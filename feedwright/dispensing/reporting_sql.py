"""DuckDB SQL equivalents of the jobs in ``reporting``."""

from feedwright.dispensing.extracts_sql import csv_record
from feedwright.dispensing.order_loads_sql import MERGE_BY_LINE_CTES
from feedwright.dispensing.tables_sql import (
    CLOCK,
    TIMED_LINES_CTE,
    REPORT_VALUE_COLUMNS,
    parse_timestamp_sql,
)

PERIOD_COLUMNS = "report_start_date, report_end_date"
REPORT_JOIN_CONDITION = """
l.report_database = d.report_database AND l.report_schema = d.report_schema
AND replace(l.report_table, '_CORRECTIONS', '') = d.report_table
"""

# Adds the due period's bounds to ``runs``, which must have ``as_of``, ``frequency`` and ``start_of_week``.
_DUE_PERIOD_CTES = """
started AS (
    SELECT *, date_trunc('day', as_of)::TIMESTAMP AS today,
           list_position(
               ['MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY'], start_of_week
           ) AS first_weekday,
           CASE frequency
               WHEN 'hour' THEN date_trunc('hour', as_of) - to_hours(if(hour(as_of) = 8, 13, 2))
               WHEN 'day' THEN today - to_days(if(isodow(as_of) = 1, 3, 1))
               WHEN 'week' THEN today - to_days(7 + (isodow(as_of) + 7 - first_weekday)::INTEGER % 7)
               WHEN 'month' THEN date_trunc('month', as_of) - INTERVAL 1 MONTH
               WHEN 'quarter' THEN date_trunc('quarter', as_of - INTERVAL 1 MONTH)
               WHEN 'half_year' THEN CASE WHEN month(as_of) < 4 THEN make_date(year(as_of) - 1, 4, 1)
                                          WHEN month(as_of) < 10 THEN make_date(year(as_of) - 1, 10, 1)
                                          ELSE make_date(year(as_of), 4, 1) END
               ELSE date_trunc('year', as_of)
           END::TIMESTAMP AS report_start_date
    FROM runs
),
due AS (
    SELECT *, report_start_date + CASE frequency
               WHEN 'hour' THEN to_hours(if(hour(as_of) = 8, 12, 1))
               WHEN 'day' THEN to_days(if(isodow(as_of) = 1, 3, 1))
               WHEN 'week' THEN INTERVAL 7 DAY WHEN 'month' THEN INTERVAL 1 MONTH
               WHEN 'quarter' THEN INTERVAL 3 MONTH WHEN 'half_year' THEN INTERVAL 6 MONTH ELSE INTERVAL 1 YEAR
           END - INTERVAL 1 MICROSECOND AS report_end_date
    FROM started
)"""

# Explodes ``due`` to one row per destination and adds the file name.
_FILE_NAME_CTES = r"""
destined AS (
    SELECT *, unnest(destinations) AS destination, generate_subscripts(destinations, 1)::INTEGER AS destination_no,
           CASE WHEN frequency IN ('month', 'week') AND boundary_date = 'beginning' THEN report_start_date
                WHEN frequency = 'week' THEN report_end_date WHEN frequency = 'hour' THEN as_of
                ELSE date_trunc('day', as_of) END::TIMESTAMP AS name_time
    FROM due
),
filled AS (
    SELECT *, replace(replace(replace(replace(replace(replace(
               replace(destination.name_template, '%QUARTERNUM%', quarter(report_start_date)::VARCHAR),
               '%Y', strftime(name_time, '%Y')), '%m', strftime(name_time, '%m')),
               '%d', strftime(name_time, '%d')), '%H', strftime(name_time, '%H')),
               '%M', strftime(name_time, '%M')), '%S', strftime(name_time, '%S')) AS file_name
    FROM destined
),
named AS (
    SELECT *, lower(destination.archive_path) || file_name AS file_key,
           regexp_replace(file_name, '(\.[^.]*)?$', '_RESTATE\1') AS restatement_name
    FROM filled
)"""

_CURRENT_ROWS_CTE = """
current_rows AS (
    SELECT * FROM report_rows WHERE NOT is_correction
    QUALIFY row_number() OVER (
        PARTITION BY report_id, report_record_id ORDER BY updated_on DESC NULLS LAST, report_run_id DESC
    ) = 1
)"""


def _ranked(lines_sql: str, period_cols: str = PERIOD_COLUMNS) -> str:
    """Build the ``ranked`` CTE of top regions per period from an order line query that includes ``period_cols``."""
    return f"""
    sales AS (
        SELECT {period_cols}, region, product_category,
               sum(sales_amount)::DECIMAL(28, 2) AS total_sales, count(order_id) AS total_orders
        FROM ({lines_sql}) GROUP BY ALL
    ),
    ranks AS (
        SELECT {period_cols}, region,
               rank() OVER (PARTITION BY {period_cols} ORDER BY sum(total_sales) DESC NULLS LAST) AS region_rank
        FROM sales GROUP BY {period_cols}, region
    ),
    ranked AS (SELECT * FROM sales JOIN ranks USING ({period_cols}, region) WHERE region_rank <= 5)"""


def _build_ranking_ctes(start: str, end_exclusive: str) -> str:
    lines_sql = f"SELECT 1 AS period, * FROM timed WHERE order_time >= '{start}' AND order_time < '{end_exclusive}'"
    return f"{TIMED_LINES_CTE}, {_ranked(lines_sql, 'period')}"


_DUE_PERIOD_LINES = f"""
SELECT * FROM timed JOIN (SELECT DISTINCT {PERIOD_COLUMNS} FROM due) ON order_time BETWEEN report_start_date AND report_end_date
"""
# Derives the export files from ``due``, with the row count and total sales of each.
_RENDER_CTES = f"""
{_FILE_NAME_CTES}, {_CURRENT_ROWS_CTE}, {TIMED_LINES_CTE}, {_ranked(_DUE_PERIOD_LINES)},
kept AS (SELECT report_id, {PERIOD_COLUMNS}, count(*) AS n, sum(total_sales) AS total FROM current_rows GROUP BY ALL),
fresh AS (SELECT {PERIOD_COLUMNS}, count(*) AS n, sum(total_sales) AS total FROM ranked GROUP BY ALL),
rendered AS (
    SELECT named.*, kept.n IS NULL AS extracted, coalesce(kept.n, fresh.n, 0) AS row_count,
           coalesce(if(kept.n IS NULL, fresh.total, kept.total), 0)::DECIMAL(38, 2) AS total_sales
    FROM named LEFT JOIN kept USING (report_id, {PERIOD_COLUMNS}) LEFT JOIN fresh USING ({PERIOD_COLUMNS})
)"""

TOP_REGIONS_OF_QUARTER = f"""
WITH {_build_ranking_ctes("2024-04-01", "2024-07-01")}
SELECT {REPORT_VALUE_COLUMNS} FROM ranked ORDER BY region_rank, total_sales DESC NULLS LAST
"""

_FEED_BY_PERIOD = f"""
SELECT * FROM (SELECT *, {parse_timestamp_sql("order_date")} AS order_time FROM last_rows)
JOIN periods ON order_time BETWEEN report_start_date AND report_end_date
"""
TOP_REGIONS_OF_MERGED_FEED = f"""
WITH {MERGE_BY_LINE_CTES},
periods (frequency, {PERIOD_COLUMNS}) AS (
    VALUES ('month', TIMESTAMP '2024-06-01', TIMESTAMP '2024-06-30 23:59:59.999999'),
           ('decade', TIMESTAMP '2020-01-01', TIMESTAMP '2029-12-31 23:59:59.999999')
),
{_ranked(_FEED_BY_PERIOD, f"frequency, {PERIOD_COLUMNS}")}
SELECT frequency, {PERIOD_COLUMNS}, {REPORT_VALUE_COLUMNS} FROM ranked
"""

SCHEDULED_RUN_CTES = f"runs AS (SELECT *, {CLOCK} AS as_of FROM report_defs WHERE enabled), {_DUE_PERIOD_CTES}, {_RENDER_CTES}"

SCHEDULED_FILES = f"""
WITH {SCHEDULED_RUN_CTES}
SELECT report_id, destination_no, report_start_date AS period_start, report_end_date AS period_end, extracted,
       file_key, row_count, total_sales, if(destination.submit_enabled, {CLOCK}, NULL) AS submitted_at
FROM rendered
"""

NEW_SNAPSHOT_VALUES = f"""
WITH {SCHEDULED_RUN_CTES}
SELECT report_id, {REPORT_VALUE_COLUMNS}, {PERIOD_COLUMNS} FROM due ANTI JOIN kept USING (report_id, {PERIOD_COLUMNS}) JOIN ranked USING ({PERIOD_COLUMNS})
"""

RESTATED_FILES = f"""
WITH due AS (
    SELECT *, TIMESTAMP '2024-07-05' AS as_of, TIMESTAMP '2024-05-01' AS report_start_date,
           TIMESTAMP '2024-05-31 23:59:59.999999' AS report_end_date
    FROM report_defs WHERE enabled
), {_RENDER_CTES}
SELECT report_id, destination_no, extracted, restatement_name AS file_name, row_count, total_sales FROM rendered
"""

STORED_PERIOD_ROWS = f"""
WITH {_CURRENT_ROWS_CTE},
targets AS (
    SELECT report_id, generate_subscripts(destinations, 1)::INTEGER AS destination_no FROM report_defs WHERE enabled
)
SELECT report_id, {PERIOD_COLUMNS}, destination_no,
       row_number() OVER (PARTITION BY report_id, {PERIOD_COLUMNS}, destination_no ORDER BY report_record_id) AS row_no,
       {REPORT_VALUE_COLUMNS}
FROM current_rows JOIN targets USING (report_id)
"""

MONTHLY_FILE_LINES = f"""
WITH {_build_ranking_ctes("2024-06-01", "2024-07-01")}
SELECT 'regions_20240601.csv' AS file_name, 1::BIGINT AS line_no, '{REPORT_VALUE_COLUMNS.upper().replace(" ", "")}' AS line
UNION ALL
SELECT 'regions_20240601.csv',
       1 + row_number() OVER (ORDER BY region_rank, total_sales DESC NULLS LAST, region, product_category NULLS LAST),
       {csv_record(REPORT_VALUE_COLUMNS, ",")}
FROM ranked
"""

LOG_AFTER_SUBMISSION = f"""
WITH due AS (
    SELECT DISTINCT report_run_id, file_name, {CLOCK} AS sent_at
    FROM export_log l JOIN report_defs d ON {REPORT_JOIN_CONDITION}
    WHERE submitted_at IS NULL AND enabled AND destination_no > 0 AND destinations[destination_no].submit_enabled
)
SELECT export_log.* REPLACE (coalesce(submitted_at, sent_at) AS submitted_at)
FROM export_log LEFT JOIN due USING (report_run_id, file_name)
"""

EXPORT_HISTORY = """
WITH numbered AS (
    SELECT recipient, l.report_table,
           row_number() OVER (
               PARTITION BY recipient, l.report_table ORDER BY exported_at DESC, report_run_id DESC, file_name
           ) AS history_no,
           file_name, report_run_id, exported_at
    FROM export_log l JOIN (SELECT DISTINCT recipient, report_table FROM report_defs WHERE enabled) d
    ON l.report_table = d.report_table AND starts_with(lower(report_schema), lower(recipient))
)
SELECT *, history_no = min(history_no) OVER (PARTITION BY recipient, report_table, file_name) AS is_latest FROM numbered
"""

LATEST_EXPORTS = f"""
SELECT report_id, file_name, exported_at, report_run_id FROM export_log l JOIN report_defs d ON {REPORT_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY report_id, file_name ORDER BY exported_at DESC, report_run_id DESC) = 1
"""

STORED_PERIODS = f"""
SELECT report_id, {PERIOD_COLUMNS}, count(*) AS stored_rows,
       first(report_run_id ORDER BY updated_on NULLS FIRST, report_run_id) AS report_run_id
FROM report_rows WHERE NOT is_correction GROUP BY ALL
"""

_LINES_BY_HOUR = """
SELECT *, CASE WHEN hour(order_time) < 7 THEN order_time::DATE - INTERVAL 5 HOUR
               WHEN hour(order_time) < 19 THEN date_trunc('hour', order_time)
               ELSE order_time::DATE + INTERVAL 19 HOUR END AS report_start_date,
       report_start_date + to_hours(if(hour(report_start_date) = 19, 12, 1)) - INTERVAL 1 MICROSECOND AS report_end_date
FROM timed
"""
TOP_REGIONS_BY_HOUR = f"WITH {TIMED_LINES_CTE}, {_ranked(_LINES_BY_HOUR)} SELECT {PERIOD_COLUMNS}, {REPORT_VALUE_COLUMNS} FROM ranked"

# Maps each frequency to the start date and length of the period containing ``order_time``.
_CALENDARS = {
    "day": (
        "order_time::DATE - greatest(isodow(order_time) - 5, 0)::INTEGER",
        "to_days(if(isodow(order_time) >= 5, 3, 1))",
    ),
    "week": ("date_trunc('week', order_time)", "INTERVAL 7 DAY"),
    "month": ("date_trunc('month', order_time)", "INTERVAL 1 MONTH"),
    "quarter": ("date_trunc('quarter', order_time)", "INTERVAL 3 MONTH"),
    "half_year": (
        "date_trunc('quarter', order_time) - to_months(quarter(order_time)::INTEGER % 2 * 3)",
        "INTERVAL 6 MONTH",
    ),
    "year": ("date_trunc('year', order_time)", "INTERVAL 1 YEAR"),
}
_LINES_BY_CALENDAR = " UNION ALL ".join(
    f"""SELECT *, '{frequency}' AS frequency, ({start})::TIMESTAMP AS report_start_date,
               report_start_date + {length} - INTERVAL 1 MICROSECOND AS report_end_date FROM timed"""
    for frequency, (start, length) in _CALENDARS.items()
)
TOP_REGIONS_BY_CALENDAR = f"""
WITH {TIMED_LINES_CTE}, {_ranked(_LINES_BY_CALENDAR, f"frequency, {PERIOD_COLUMNS}")}
SELECT frequency, {PERIOD_COLUMNS}, {REPORT_VALUE_COLUMNS} FROM ranked
"""

PERIODS_BY_RUN_TIME = f"""
WITH {TIMED_LINES_CTE},
runs AS (
    SELECT as_of,
           unnest((SELECT list(DISTINCT struct_pack(frequency, start_of_week)) FROM report_defs), recursive := true)
    FROM (SELECT DISTINCT date_trunc('hour', order_time) AS as_of FROM timed)
), {_DUE_PERIOD_CTES}
SELECT as_of, frequency, start_of_week,
       CASE WHEN frequency = 'hour' AND hour(as_of) <> 8 THEN as_of
            WHEN frequency = 'day' AND isodow(as_of) = 1 THEN today
            WHEN frequency = 'week' THEN today - INTERVAL 7 DAY
            WHEN frequency IN ('month', 'quarter') THEN today - INTERVAL 1 MONTH
            ELSE report_start_date END AS target_date,
       report_start_date AS period_start, report_end_date AS period_end
FROM due
"""

FILE_NAMES_BY_RUN_TIME = f"""
WITH runs AS (
    SELECT *, unnest(['2024-02-29 09:20:30', '2024-04-15 08:20:00', '2025-01-01 20:20:00']::TIMESTAMP[]) AS as_of
    FROM report_defs
), {_DUE_PERIOD_CTES}, {_FILE_NAME_CTES}
SELECT report_id, destination_no, as_of, file_name, restatement_name, file_key FROM named
"""
