"""DuckDB SQL equivalents of the jobs in ``ingestion`` that do not parse data files."""

from feedwright.dispensing.order_loads_sql import INSERT_AUDIT_COLUMNS
from feedwright.dispensing.tables_sql import (
    VALIDATED_FEED_CTES,
    CLOCK,
    DATASET_FILES_CTES,
    DATASET_LEDGERS_CTE,
    FIELDS,
    format_fields,
)

NEW_AND_CHANGED_FILES = f"""
WITH {DATASET_FILES_CTES}, {DATASET_LEDGERS_CTE}
SELECT f.dataset, f.file_name, if(count(e.record_id) = 0, 'new', 'changed') AS outcome,
       date_trunc('second', f.modified_at) AS file_modified_at, min(e.record_id) AS kept_record_id,
       f.raw_key, octet_length(f.file_bytes) AS size_bytes, sha256(f.file_bytes) AS sha256
FROM files f LEFT JOIN entries e USING (dataset, file_name)
WHERE NOT paired
GROUP BY f.dataset, f.file_name, f.modified_at, f.raw_key, f.file_bytes, f.source_kind
HAVING count(e.record_id) = 0
    OR (f.source_kind = 'S3' AND bool_and(e.file_modified_at <> date_trunc('second', f.modified_at)))
"""

FILES_BY_MISSED_RUN = f"""
WITH {DATASET_FILES_CTES}, {DATASET_LEDGERS_CTE},
unregistered AS (
    SELECT f.dataset, f.file_name, f.modified_at, if(f.paired, t.modified_at, f.modified_at) AS partner_at,
           if(f.cadence = 'daily', INTERVAL 1 DAY, INTERVAL 1 HOUR) AS span,
           if(f.cadence = 'daily', date_trunc('day', f.modified_at), date_trunc('hour', f.modified_at)) AS own_start
    FROM files f LEFT JOIN (FROM files WHERE file_role = 'trigger') t USING (dataset, stem)
    ANTI JOIN entries e ON e.dataset = f.dataset AND e.file_name = f.file_name
    WHERE f.source_kind = 'SFTP' AND (NOT f.paired OR (f.file_role = 'data' AND t.file_name IS NOT NULL))
),
runs AS (SELECT *, unnest([own_start - span, own_start]) AS run_start FROM unregistered)
SELECT dataset, file_name, modified_at,
       min(run_start) FILTER (
           modified_at BETWEEN run_start AND run_start + span AND partner_at BETWEEN run_start AND run_start + span
       ) AS window_start,
       window_start + span AS window_end
FROM runs GROUP BY dataset, file_name, modified_at, span
"""

_BRANCH_CTES = f"{VALIDATED_FEED_CTES}, {DATASET_LEDGERS_CTE}, branch AS (SELECT * FROM entries WHERE dataset = 'branch_orders')"

STAGED_FILES = f"""
WITH {_BRANCH_CTES},
numbered AS (
    SELECT record_id, file_name, coalesce(extract_end, file_modified_at) AS dated, loaded AS was_loaded,
           (SELECT coalesce(max(sequence_number), 0) FROM branch)
           + row_number() OVER (ORDER BY file_modified_at, run_number NULLS LAST, file_name, record_id) AS number
    FROM branch WHERE stage_key IS NULL
)
SELECT record_id, file_name, number AS sequence_number,
       if(count(row_no) = 0, 'Empty Source',
          'BRANCH/SFTP/DISPENSING/ORDER_LINES' || strftime(dated, '/%Y/%-m/%-d/ORDER_LINES_') || number || '.parquet'
       ) AS stage_key,
       {CLOCK} AS staged_at, count(row_no) = 0 OR was_loaded IS TRUE AS loaded,
       count(*) FILTER (len(failed_checks) = 0) AS rows_staged,
       count(*) FILTER (len(failed_checks) > 0) AS rows_quarantined
FROM numbered LEFT JOIN judged USING (file_name)
GROUP BY record_id, file_name, number, dated, was_loaded
"""

_APPLY_QUEUE_CTES = f"""
refresh AS (
    SELECT coalesce(max(turn), 0) AS refresh_turn FROM queue SEMI JOIN feed USING (file_name)
    WHERE lower(string_split(split_part(file_name, '.', 1), '_')[-2]) = 'adhoc'
),
queued AS (SELECT *, (SELECT refresh_turn FROM refresh) AS refresh_turn FROM queue JOIN clean USING (file_name)),
base AS (
    SELECT * FROM order_lines WHERE (SELECT refresh_turn FROM refresh) = 0
    UNION ALL SELECT {FIELDS}, {INSERT_AUDIT_COLUMNS} FROM queued WHERE turn = refresh_turn
),
last_rows AS (
    SELECT *, if(line_id IS NULL, file_name, arg_min(file_name, turn) OVER line) AS first_file,
           line_id IS NOT NULL AND min(turn) OVER line < turn AS resent
    FROM queued WHERE turn > refresh_turn
    WINDOW line AS (PARTITION BY line_id)
    QUALIFY line_id IS NULL OR row_number() OVER (PARTITION BY line_id ORDER BY turn DESC, row_no DESC) = 1
)
SELECT * FROM base ANTI JOIN last_rows USING (line_id)
UNION ALL
SELECT {format_fields("new.{name}")}, old.inserted_on, old.source_data, {CLOCK}, 'SYSTEM'
FROM base old JOIN last_rows new USING (line_id)
UNION ALL
SELECT {FIELDS}, {CLOCK}, first_file, if(resent, {CLOCK}, NULL), if(resent, 'SYSTEM', NULL)
FROM last_rows ANTI JOIN base USING (line_id)
"""

ORDERS_AFTER_STAGED_FILES = f"""
WITH {_BRANCH_CTES},
queue AS (
    SELECT file_name, row_number() OVER (ORDER BY sequence_number NULLS LAST, record_id) AS turn
    FROM branch WHERE stage_key IS NOT NULL AND loaded IS NOT TRUE
),
{_APPLY_QUEUE_CTES}
"""

ORDERS_AFTER_UNLOADED_FILES = f"""
WITH {_BRANCH_CTES},
queue AS (
    SELECT file_name, row_number() OVER (ORDER BY sequence_number NULLS LAST, record_id) AS turn
    FROM branch WHERE stage_key IS NOT NULL AND loaded IS NOT TRUE
    UNION ALL
    SELECT file_name, (SELECT count(*) FROM branch)
           + row_number() OVER (ORDER BY file_modified_at, run_number NULLS LAST, file_name, record_id)
    FROM branch WHERE stage_key IS NULL AND loaded IS NOT TRUE
),
{_APPLY_QUEUE_CTES}
"""
