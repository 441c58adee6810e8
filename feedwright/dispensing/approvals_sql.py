"""DuckDB reference queries for the ``approvals`` jobs."""

from feedwright.dispensing.reporting_sql import PERIOD_COLUMNS, REPORT_JOIN_CONDITION
from feedwright.dispensing.tables_sql import (
    CLOCK,
    REPORT_VALUE_COLUMNS,
    format_fields,
    present,
)

_VALUE_COLUMN_NAMES = REPORT_VALUE_COLUMNS.split(", ")

_STORED_ROWS_CTES = f"""
snapshots AS (SELECT * EXCLUDE (is_correction) FROM report_rows WHERE NOT is_correction),
stored_corrections AS (SELECT * EXCLUDE (is_correction) FROM report_rows WHERE is_correction),
file_runs AS (
    SELECT report_id, file_name, report_run_id AS file_run_id, reference_column
    FROM export_log l JOIN report_defs d ON {REPORT_JOIN_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY report_id, file_name ORDER BY exported_at DESC, report_run_id DESC) = 1
)"""

# Both fragments define the ``corrections`` and ``requests`` CTEs: before and after applying new submissions.
_BEFORE_SUBMISSIONS_CTES = f"""
{_STORED_ROWS_CTES}, corrections AS (SELECT * FROM stored_corrections), requests AS (SELECT * FROM approval_requests)
"""
_AFTER_SUBMISSIONS_CTES = f"""
{_STORED_ROWS_CTES},
submissions AS (
    SELECT DISTINCT action_id, action_kind, user_name, acted_at, report_run_id, report_id, file_name, submitted_on
    FROM review_actions WHERE action_kind IN ('correct', 'restate')
),
taken AS (
    SELECT a.action_id, s.report_id, a.report_run_id, s.report_record_id,
           {format_fields("if(e.action_id IS NULL, s.{name}, e.{name}) AS {name}", _VALUE_COLUMN_NAMES)},
           {PERIOD_COLUMNS}, inserted_on, a.file_name AS source_data, a.acted_at AS updated_on, lower(a.user_name) AS updated_by
    FROM submissions a JOIN file_runs f USING (report_id, file_name)
    JOIN snapshots s ON s.report_id = a.report_id AND s.report_run_id = file_run_id
    LEFT JOIN review_actions e ON e.action_id = a.action_id AND e.report_record_id = s.report_record_id
    WHERE a.action_kind = 'restate' OR e.action_id IS NOT NULL
),
corrections AS (
    SELECT * FROM stored_corrections ANTI JOIN taken USING (report_id, report_record_id)
    UNION ALL
    SELECT * EXCLUDE (action_id) FROM taken
    QUALIFY row_number() OVER (PARTITION BY report_id, report_record_id ORDER BY updated_on DESC, action_id DESC) = 1
),
requests AS (
    SELECT * FROM approval_requests
    UNION ALL
    SELECT report_run_id, report_database, report_schema, report_table, file_name, lower(user_name), submitted_on,
           action_kind = 'restate', NULL, NULL, NULL, false
    FROM submissions SEMI JOIN taken USING (action_id) JOIN report_defs USING (report_id)
)"""

# Derives the ``decided`` and ``appended`` CTEs from ``requests`` and ``corrections``.
_DECISION_CTES = """
decisions AS (
    SELECT r.report_run_id, restatement, action_id, action_kind = 'approve' AS approves, user_name, acted_at
    FROM requests r JOIN review_actions a USING (report_run_id)
    WHERE NOT deleted AND approved_on IS NULL
    AND (action_kind = 'approve' OR (action_kind = 'reject' AND a.submitted_on = r.submitted_on))
    QUALIFY row_number() OVER (PARTITION BY r.report_run_id ORDER BY acted_at, action_id) = 1
),
decided AS (
    SELECT requests.* REPLACE (
        if(approves, lower(user_name), approved_by) AS approved_by, if(approves, acted_at, approved_on) AS approved_on,
        coalesce(NOT approves, deleted) AS deleted
    )
    FROM requests LEFT JOIN decisions USING (report_run_id)
),
appended AS (
    SELECT * FROM corrections SEMI JOIN (
        SELECT decisions.report_run_id, report_record_id FROM decisions JOIN review_actions USING (action_id)
        WHERE approves AND NOT restatement
    ) USING (report_run_id, report_record_id)
)"""

# Derives the fix file metadata from ``decided`` and ``corrections``.
_PUBLISH_CTES = rf"""
approved AS (
    SELECT report_run_id, report_id, restatement, destinations[1] AS destination,
           regexp_replace(original_file_name, '\.[^.]*$', '') AS front,
           regexp_extract(original_file_name, '\.[^.]*$') AS ending
    FROM decided l JOIN report_defs d ON {REPORT_JOIN_CONDITION}
    WHERE enabled AND NOT deleted AND approved_on IS NOT NULL AND completed_on IS NULL
),
sizes AS (SELECT report_run_id, count(*) AS n, sum(total_sales) AS total FROM corrections GROUP BY ALL),
published AS (
    SELECT report_run_id, report_id,
           regexp_replace(front, '_V[0-9]+$', '') || '_V'
           || (coalesce(TRY_CAST(regexp_extract(front, '_V([0-9]+)$', 1) AS HUGEINT), 0) + 1)
           || ending AS fix_file_name,
           lower(destination.archive_path) || fix_file_name AS file_key, destination.file_format AS file_format,
           coalesce(n, 0) AS row_count, coalesce(total, 0)::DECIMAL(38, 2) AS total_sales,
           if(restatement, NULL, {CLOCK}) AS completed_on
    FROM approved LEFT JOIN sizes USING (report_run_id)
)"""

CORRECTIONS_AFTER_SUBMISSIONS = (
    f"WITH {_AFTER_SUBMISSIONS_CTES} SELECT * FROM corrections"
)

DECIDED_REQUESTS = (
    f"WITH {_BEFORE_SUBMISSIONS_CTES}, {_DECISION_CTES} SELECT * FROM decided"
)

SNAPSHOTS_AFTER_APPROVALS = f"WITH {_BEFORE_SUBMISSIONS_CTES}, {_DECISION_CTES} SELECT * FROM snapshots UNION ALL SELECT * FROM appended"

FIX_FILES = f"WITH {_BEFORE_SUBMISSIONS_CTES}, decided AS (SELECT * FROM requests), {_PUBLISH_CTES} SELECT * FROM published"

REQUESTS_AFTER_CYCLE = f"""
WITH {_AFTER_SUBMISSIONS_CTES}, {_DECISION_CTES}, {_PUBLISH_CTES}
SELECT report_run_id, restatement,
       CASE WHEN deleted THEN 'rejected' WHEN approved_on IS NULL THEN 'pending'
            WHEN coalesce(r.completed_on, p.completed_on) IS NULL THEN 'approved' ELSE 'completed' END AS request_state,
       coalesce(n, 0) AS correction_rows,
       (SELECT count(*) FROM appended a WHERE a.report_run_id = r.report_run_id) AS appended_rows, fix_file_name
FROM decided r LEFT JOIN published p USING (report_run_id) LEFT JOIN sizes USING (report_run_id)
"""

EXPORTED_FILE_ROWS = f"""
WITH {_STORED_ROWS_CTES},
shown AS (
    SELECT s.report_id, file_name, report_run_id, report_record_id, reference_column,
           row_number() OVER (PARTITION BY s.report_id, file_name ORDER BY report_record_id) AS row_no,
           {format_fields(present("{name}::VARCHAR") + " AS {name}", _VALUE_COLUMN_NAMES)}
    FROM file_runs f JOIN snapshots s ON s.report_id = f.report_id AND report_run_id = file_run_id
)
SELECT report_id, file_name, row_no, report_run_id,
       CASE reference_column WHEN 'region' THEN region WHEN 'product_category' THEN product_category
            ELSE row_no::VARCHAR END AS reference_id,
       'https://portal.example/record/' || report_record_id AS link, {REPORT_VALUE_COLUMNS}
FROM shown
"""

APPROVAL_QUEUE = f"""
SELECT report_run_id, row_number() OVER (ORDER BY submitted_on DESC, report_run_id) AS queue_no,
       original_file_name, submitted_by, submitted_on,
       CASE WHEN approved_on IS NULL THEN 'pending' WHEN completed_on IS NULL THEN 'approved'
            ELSE 'completed' END AS request_state,
       if(enabled AND lower(recipient) IN ('quillovex', 'brindlovex', 'thornovex'), report_id, NULL) AS report_id,
       (SELECT count(*) FROM report_rows c WHERE is_correction AND c.report_run_id = l.report_run_id) AS correction_rows
FROM approval_requests l LEFT JOIN report_defs d ON {REPORT_JOIN_CONDITION}
WHERE NOT deleted
"""

CHANGED_VALUES = " UNION ALL ".join(f"""(
    SELECT report_id, report_record_id, row_number() OVER versions AS version_no, '{name}' AS col_name,
           (lag({name}) OVER versions)::VARCHAR AS old_value, {name}::VARCHAR AS new_value,
           report_run_id, updated_by, updated_on
    FROM report_rows WHERE NOT is_correction
    WINDOW versions AS (PARTITION BY report_id, report_record_id ORDER BY updated_on NULLS FIRST, report_run_id)
    QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
    )""" for name in _VALUE_COLUMN_NAMES)

REQUEST_LINEAGE = f"""
WITH RECURSIVE parents AS (
    SELECT l.report_run_id, submitted_on, d.report_run_id AS parent_run_id
    FROM approval_requests l LEFT JOIN export_log d
    ON {REPORT_JOIN_CONDITION} AND file_name = original_file_name AND exported_at <= submitted_on
    QUALIFY row_number() OVER (PARTITION BY l.report_run_id ORDER BY exported_at DESC, d.report_run_id DESC) = 1
),
chains AS (
    SELECT *, parent_run_id AS root_run_id, 1::BIGINT AS chain_length
    FROM parents own
    ANTI JOIN parents earlier ON earlier.report_run_id = own.parent_run_id AND earlier.submitted_on < own.submitted_on
    UNION ALL
    SELECT own.*, root_run_id, chain_length + 1
    FROM parents own JOIN chains ON chains.report_run_id = own.parent_run_id AND chains.submitted_on < own.submitted_on
)
SELECT report_run_id, parent_run_id, root_run_id, chain_length FROM chains
"""
