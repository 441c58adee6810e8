"""DuckDB SQL equivalents of the jobs in ``order_loads``."""

from feedwright.dispensing.tables_sql import (
    VALIDATED_FEED_CTES,
    CLOCK,
    FIELDS,
    format_fields,
    parse_timestamp_sql,
)

INSERT_AUDIT_COLUMNS = f"""
{CLOCK} AS inserted_on, file_name AS source_data, NULL::TIMESTAMP AS updated_on, NULL::VARCHAR AS updated_by
"""
_ORDER_BY_LATEST = "ORDER BY modified_at DESC, file_name DESC, row_no DESC"

MERGE_BY_LINE_CTES = f"""
{VALIDATED_FEED_CTES},
last_rows AS (
    SELECT * FROM clean QUALIFY line_id IS NULL OR row_number() OVER (PARTITION BY line_id {_ORDER_BY_LATEST}) = 1
),
merged AS (
    SELECT *, false AS from_feed FROM order_lines ANTI JOIN last_rows USING (line_id)
    UNION ALL
    SELECT {format_fields("new.{name}")}, old.inserted_on, old.source_data, {CLOCK}, 'SYSTEM', true
    FROM order_lines old JOIN last_rows new USING (line_id)
    UNION ALL
    SELECT {FIELDS}, {INSERT_AUDIT_COLUMNS}, true FROM last_rows ANTI JOIN order_lines USING (line_id)
)"""

REPLACED_ORDERS = (
    f"WITH {VALIDATED_FEED_CTES} SELECT {FIELDS}, {INSERT_AUDIT_COLUMNS} FROM clean"
)

APPENDED_ORDERS = f"{REPLACED_ORDERS} UNION ALL SELECT * FROM order_lines"

ORDERS_MERGED_BY_LINE = (
    f"WITH {MERGE_BY_LINE_CTES} SELECT * EXCLUDE (from_feed) FROM merged"
)

_POSITION_JOIN_CONDITION = "old.order_id IS NOT DISTINCT FROM new.order_id AND old.line_no IS NOT DISTINCT FROM new.line_no"
ORDERS_MERGED_BY_POSITION = f"""
WITH {VALIDATED_FEED_CTES},
last_rows AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY order_id, line_no {_ORDER_BY_LATEST}) = 1)
SELECT old.* FROM order_lines old ANTI JOIN last_rows new ON {_POSITION_JOIN_CONDITION}
UNION ALL BY NAME
SELECT old.* REPLACE (
    new.line_status AS line_status, new.sales_amount AS sales_amount, {CLOCK} AS updated_on, 'SYSTEM' AS updated_by
)
FROM order_lines old JOIN last_rows new ON {_POSITION_JOIN_CONDITION}
UNION ALL BY NAME
SELECT new.order_id, new.line_no, new.line_status, new.sales_amount, {INSERT_AUDIT_COLUMNS}
FROM last_rows new ANTI JOIN order_lines old ON {_POSITION_JOIN_CONDITION}
"""

ORDERS_WITH_EXPIRED_LINES = f"""
SELECT * EXCLUDE (stale) REPLACE (
    if(stale, 'EXPIRED', line_status) AS line_status,
    if(stale, {CLOCK}, updated_on) AS updated_on,
    if(stale, 'SYSTEM', updated_by) AS updated_by
)
FROM (
    SELECT *, line_status IN ('OPEN', 'ON_HOLD') AND {parse_timestamp_sql("order_date")} < TIMESTAMP '2024-04-01' AS stale
    FROM order_lines
)
"""

LINES_WITH_AMOUNTS = """
SELECT line_id, region, sales_amount, is_refill, inserted_on FROM order_lines WHERE sales_amount IS NOT NULL
"""
