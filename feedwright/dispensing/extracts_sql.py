"""DuckDB SQL equivalents of the jobs in ``extracts``."""

from feedwright.dispensing.tables_sql import CLOCK, TIMED_LINES_CTE, parse_timestamp_sql


def csv_record(columns: str, sep: str) -> str:
    """Build SQL that formats the comma-separated ``columns`` as a delimited record with minimal quoting."""
    fields = (
        rf"""coalesce(if(regexp_matches({name}::VARCHAR, '[{sep}"\r\n]'),
                         '"' || replace({name}::VARCHAR, '"', '""') || '"', {name}::VARCHAR), '')"""
        for name in columns.split(", ")
    )
    return f"concat_ws('{sep}', {', '.join(fields)})"


_MONTH = f"coalesce(strftime({parse_timestamp_sql('order_date')}, '%Y%m'), 'undated')"

ORDERED_RECORDS = f"""
SELECT 1::BIGINT AS record_no, 'line_id,order_id,region,product_category,sales_amount,note' AS record_text
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY line_id NULLS LAST, record_text), record_text
FROM (
    SELECT line_id, {csv_record("line_id, order_id, region, product_category, sales_amount, note", ",")} AS record_text
    FROM order_lines
)
"""

COUNTED_FILES = f"""
SELECT 'lines_' || {_MONTH} || '.csv' AS file_name, 'Records|' || count(*) AS first_line,
       (strlen(first_line) + 1 + strlen('line_id|region|sales_amount|note') + 2
        + sum(strlen({csv_record("line_id, region, sales_amount, note", "|")}) + 2))::BIGINT AS size_bytes
FROM order_lines GROUP BY file_name
"""

CONTROL_FILES = f"""
WITH months AS (
    SELECT {_MONTH} AS label, count(*) AS records, (coalesce(sum(sales_amount), 0) * 100)::BIGINT AS cents,
           sum(strlen(concat(line_id, '|', product_code, '|', sales_amount)) + 2) AS body_bytes
    FROM order_lines GROUP BY label
)
SELECT 'paid_' || label || '.txt' AS file_name, 'H2024070122' AS header_line,
       printf('F%09d%s%011d.%02d', records, if(cents < 0, '-', '+'), abs(cents) // 100, abs(cents) % 100)
           AS trailer_line,
       (strlen(header_line) + 2 + body_bytes + strlen(trailer_line) + 1)::BIGINT AS size_bytes
FROM months
"""

DAILY_WORKBOOK_ROWS = f"""
WITH {TIMED_LINES_CTE}
SELECT strftime(order_time, 'lines_%Y%m%d.xlsx') AS file_name, line_id, nullif(product_code, '') AS product_code,
       sales_amount, nullif(note, '') AS note
FROM timed
"""

LINES_BY_MANUFACTURER = """
SELECT manufacturer,
       (SELECT min(obfuscated_id) FROM id_crosswalk
        WHERE recipient_id = upper(manufacturer) AND id_type = 'patient_id' AND original_id = patient_id::VARCHAR
       ) AS patient_ref,
       product_code, order_date, quantity, sales_amount
FROM order_lines
JOIN (SELECT DISTINCT * FROM product_codes WHERE row_state = 'stored' AND manufacturer IS NOT NULL) USING (product_code)
"""

CONTACT_HISTORY = f"""
WITH known AS (SELECT * FROM order_lines WHERE patient_id IS NOT NULL)
SELECT *, {CLOCK} AS date_added FROM (
    SELECT DISTINCT patient_id, referral_id, order_id, rx_number, 'refills_due' AS list_name
    FROM known WHERE line_status = 'OPEN' AND is_refill
    UNION ALL
    SELECT patient_id, NULL, NULL, NULL, 'on_hold' FROM known WHERE line_status = 'ON_HOLD'
    GROUP BY patient_id, order_id, region
    UNION ALL
    SELECT DISTINCT patient_id, NULL, NULL, NULL, 'recalled' FROM known WHERE line_status = 'RECALLED'
)
"""
