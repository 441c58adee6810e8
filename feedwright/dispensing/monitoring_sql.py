"""DuckDB SQL equivalents of the jobs in ``monitoring``."""

from feedwright.dispensing.order_loads_sql import MERGE_BY_LINE_CTES
from feedwright.dispensing.tables_sql import (
    CLOCK,
    DATASET_FILES_CTES,
    DATASET_LEDGERS_CTE,
    FIELDS,
    format_fields,
    parse_timestamp_sql,
)

BACKLOG = f"""
WITH {DATASET_LEDGERS_CTE}
SELECT dataset, count(record_id) AS registered_files,
       count(record_id) FILTER (stage_key IS NULL) AS unstaged_files,
       count(stage_key) FILTER (loaded IS NOT TRUE) AS unloaded_files,
       count(*) FILTER (stage_key = 'Empty Source') AS empty_files,
       coalesce(max(sequence_number), 0) AS high_sequence,
       min(file_modified_at) FILTER (stage_key IS NULL OR loaded IS NOT TRUE) AS oldest_pending_at
FROM dataset_defs LEFT JOIN entries USING (dataset) GROUP BY dataset
"""

LOAD_QUEUE = f"""
WITH {DATASET_LEDGERS_CTE},
pending AS (SELECT *, stage_key IS NOT NULL AS staged FROM entries WHERE loaded IS NOT TRUE)
SELECT dataset,
       row_number() OVER (
           PARTITION BY dataset
           ORDER BY staged DESC, if(staged, sequence_number, NULL), if(staged, NULL, file_modified_at),
                    if(staged, NULL, run_number), if(staged, NULL, file_name), record_id
       ) AS queue_no,
       record_id, file_name, staged,
       if(paired AND lower(string_split(split_part(file_name, '.', 1), '_')[-2]) = 'adhoc', 'replace', load_mode)
           AS load_mode
FROM pending JOIN dataset_defs USING (dataset)
"""

RUN_GAPS = """
WITH runs AS (
    SELECT array_to_string(pieces[:-3], '_') AS feed_name, run_number,
           min(extract_begin) AS extract_begin, max(extract_end) AS extract_end
    FROM (SELECT *, string_split(split_part(file_name, '.', 1), '_') AS pieces FROM file_ledger)
    WHERE run_number IS NOT NULL AND len(pieces) >= 3 GROUP BY ALL
)
SELECT feed_name, lag(run_number) OVER feed + 1 AS first_missing, run_number - 1 AS last_missing,
       run_number - lag(run_number) OVER feed - 1 AS missing_runs,
       lag(extract_end) OVER feed AS covered_until, extract_begin AS resumed_from
FROM runs WINDOW feed AS (PARTITION BY feed_name ORDER BY run_number) QUALIFY missing_runs > 0
"""

UNPAIRED_FILES = f"""
WITH {DATASET_FILES_CTES}
SELECT dataset, file_name,
       CASE file_role WHEN 'data' THEN 'no_trigger' WHEN 'trigger' THEN 'no_data' ELSE 'unknown_kind' END AS problem,
       modified_at, floor(date_diff('microsecond', modified_at, {CLOCK}) / 3600e6)::BIGINT AS waiting_hours
FROM files own
WHERE paired AND (file_role = 'other' OR NOT EXISTS (
    SELECT 1 FROM files partner
    WHERE partner.dataset = own.dataset AND partner.stem = own.stem
    AND partner.file_role NOT IN ('other', own.file_role)
))
"""

FILE_ACTIVITY = """
SELECT 'landed' AS batch_name, file_name, landed_at AS event_at, provider,
       NULL::VARCHAR AS report_run_id, NULL::VARCHAR AS submitted_by
FROM file_ledger
UNION ALL SELECT 'exported', file_name, exported_at, NULL, report_run_id, NULL FROM export_log
UNION ALL SELECT 'requested', original_file_name, submitted_on, NULL, report_run_id, submitted_by FROM approval_requests
"""

DUPLICATE_LINE_IDS = f"""
SELECT line_id, count(*) AS row_count, count(DISTINCT row({FIELDS})) AS version_count,
       count(DISTINCT source_data) AS file_count, min(inserted_on) AS first_inserted_on
FROM order_lines WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1
"""

_COLUMN_DIFF_EXPRS = format_fields(
    "if(bool_or(old.{name} IS DISTINCT FROM new.{name}) AND count(old.line_id) > 0, '{name}', NULL)"
)
FEED_TARGET_RECONCILIATION = f"""
WITH {MERGE_BY_LINE_CTES},
compared AS (
    SELECT new.line_id, file_name, count(old.line_id) AS target_rows,
           list_filter([{_COLUMN_DIFF_EXPRS}], lambda name: name IS NOT NULL) AS changed_columns
    FROM last_rows new LEFT JOIN order_lines old ON old.line_id = new.line_id
    WHERE new.line_id IS NOT NULL GROUP BY new.line_id, file_name
)
SELECT line_id, file_name, target_rows,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN len(changed_columns) = 0 THEN 'same' ELSE 'different' END
           AS outcome,
       changed_columns
FROM compared
"""

MONTHS_CHANGED_BY_FEED = f"""
WITH {MERGE_BY_LINE_CTES},
sides AS (SELECT false AS later, * FROM order_lines UNION ALL SELECT true, * EXCLUDE (from_feed) FROM merged)
SELECT date_trunc('month', {parse_timestamp_sql("order_date")})::DATE AS order_month, region,
       count(*) FILTER (NOT later) AS lines_before, count(*) FILTER (later) AS lines_after,
       coalesce(sum(sales_amount) FILTER (NOT later), 0)::DECIMAL(28, 2) AS sales_before,
       coalesce(sum(sales_amount) FILTER (later), 0)::DECIMAL(28, 2) AS sales_after
FROM sides GROUP BY order_month, region
HAVING order_month IS NOT NULL AND (lines_before <> lines_after OR sales_before <> sales_after)
"""
