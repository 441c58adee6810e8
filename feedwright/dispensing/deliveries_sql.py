"""DuckDB reference queries for the ``deliveries`` jobs that don't parse file contents."""

from feedwright.dispensing.tables_sql import DATASET_FILES_CTES, parse_timestamp_sql

CLASSIFIED_FILES = f"""
WITH named AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS name, split_part(name, '.', 1) AS stem,
           string_split(stem, '_') AS pieces,
           CASE WHEN contains(lower(name), '_data') THEN 'DATA' WHEN contains(lower(name), '_adhoc') THEN 'ADHOC'
                WHEN contains(lower(name), '_recon') THEN 'RECON' END AS kind
    FROM drop_files WHERE NOT ends_with(file_path, '/')
),
dated AS (SELECT *, if(len(pieces) >= 3, {parse_timestamp_sql("pieces[-1]")}, NULL) AS name_time FROM named)
SELECT file_path, stem, if(contains(name, '.'), string_split(name, '.')[-1], NULL) AS extension,
       coalesce(
           CASE WHEN contains(lower(name), '.trg') THEN kind || '_TRG' WHEN contains(lower(name), '.dat') THEN kind END,
           'UNKNOWN'
       ) AS file_kind,
       if(name_time IS NULL, NULL, array_to_string(pieces[:-3], '_')) AS feed_name,
       if(name_time IS NULL, NULL, pieces[-2]) AS name_kind, name_time
FROM dated
"""

DUPLICATE_FILES = f"""
WITH {DATASET_FILES_CTES}
SELECT dataset, file_name, modified_at, sha256(file_bytes) AS sha256,
       first(file_name) OVER (PARTITION BY dataset, file_bytes ORDER BY modified_at, file_name) AS first_file_name
FROM files WHERE size_bytes > 0 AND (file_role = 'data' OR NOT paired)
QUALIFY file_name <> first_file_name
"""
