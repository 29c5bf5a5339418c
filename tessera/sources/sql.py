"""Reference SQL for the delivery and load-audit checks, written for DuckDB."""

from __future__ import annotations

SOURCE_FINGERPRINT_SQL = """
WITH d AS (SELECT source_file, upper(sha256(content)) AS sha256, octet_length(content) AS size_bytes FROM source_blobs),
j AS (SELECT coalesce(m.source_file, d.source_file) AS source_file, m.source_file IS NOT NULL AS in_manifest,
             d.sha256, d.size_bytes, coalesce(d.sha256 = m.expected_sha256, false) AS sha_ok,
             coalesce(d.size_bytes = m.expected_size_bytes, false) AS size_ok
      FROM source_manifest m FULL JOIN d ON m.source_file = d.source_file)
SELECT source_file, in_manifest, sha256, CAST(size_bytes AS BIGINT) AS size_bytes, sha_ok, size_ok,
       in_manifest AND sha_ok AND size_ok AS passed
FROM j
"""

_NEWEST = """
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file_name ORDER BY load_id DESC) AS rn
                          FROM load_audit) WHERE rn = 1),
newest_ok AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file_name ORDER BY load_id DESC) AS rn
                             FROM load_audit WHERE status = 'succeeded') WHERE rn = 1)
"""

LATEST_LOAD_AUDIT_SQL = f"""
WITH {_NEWEST},
live AS (SELECT source_file, count(*) AS live_rows FROM invoice_lines GROUP BY 1),
h AS (SELECT source_file, upper(sha256(content)) AS sha FROM source_blobs),
j AS (SELECT n.source_file_name, n.load_id, n.status, n.loaded_row_count, n.expected_row_count,
             coalesce(l.live_rows, 0) AS live_rows, coalesce(n.source_sha256 = h.sha, false) AS hash_ok
      FROM newest n LEFT JOIN live l ON l.source_file = n.source_file_name
      LEFT JOIN h ON h.source_file = n.source_file_name)
SELECT source_file_name, load_id, status, loaded_row_count, live_rows, hash_ok,
       coalesce(loaded_row_count = expected_row_count AND expected_row_count = live_rows, false) AS counts_ok,
       coalesce(status = 'succeeded', false) AS status_ok,
       hash_ok AND coalesce(loaded_row_count = expected_row_count AND expected_row_count = live_rows, false)
         AND coalesce(status = 'succeeded', false) AS passed
FROM j
"""

ROW_COUNT_RECONCILIATION_SQL = f"""
WITH {_NEWEST},
es AS (SELECT source_file_name AS source_file, unnest(map_keys(sheet_row_counts)) AS source_sheet,
              unnest(map_values(sheet_row_counts)) AS expected_rows FROM newest_ok),
acs AS (SELECT source_file, source_sheet, count(*) AS actual_rows FROM invoice_lines GROUP BY ALL),
sheets AS (SELECT 'sheet' AS level, coalesce(es.source_file, acs.source_file) AS source_file,
                  coalesce(es.source_sheet, acs.source_sheet) AS source_sheet, es.expected_rows, acs.actual_rows
           FROM es FULL JOIN acs ON es.source_file = acs.source_file AND es.source_sheet = acs.source_sheet),
af AS (SELECT source_file, count(*) AS actual_rows FROM invoice_lines GROUP BY 1),
files AS (SELECT 'file' AS level, coalesce(n.source_file_name, af.source_file) AS source_file, NULL AS source_sheet,
                 n.expected_row_count AS expected_rows, af.actual_rows
          FROM newest_ok n FULL JOIN af ON n.source_file_name = af.source_file),
overall AS (SELECT 'overall' AS level, NULL AS source_file, NULL AS source_sheet,
                   sum(expected_rows) AS expected_rows, sum(actual_rows) AS actual_rows FROM files),
u AS (SELECT * FROM sheets UNION ALL SELECT * FROM files UNION ALL SELECT * FROM overall)
SELECT level, source_file, source_sheet, CAST(expected_rows AS BIGINT) AS expected_rows,
       CAST(actual_rows AS BIGINT) AS actual_rows, coalesce(expected_rows = actual_rows, false) AS passed
FROM u
"""

RETAIL_LOAD_AND_VALIDATE_SQL = f"""
WITH {_NEWEST},
files AS (SELECT source_file FROM source_manifest UNION SELECT source_file FROM invoice_lines),
d AS (SELECT source_file, upper(sha256(content)) AS sha, octet_length(content) AS size FROM source_blobs),
ls AS (SELECT source_file, source_sheet, count(*) AS n FROM invoice_lines GROUP BY ALL),
lc AS (SELECT source_file, sum(n) AS rows, list(struct_pack(k := source_sheet, v := n) ORDER BY source_sheet) AS sheets
       FROM ls GROUP BY 1),
ex AS (SELECT source_file_name AS source_file, expected_row_count,
              list_sort(list_transform(map_entries(sheet_row_counts), lambda e: struct_pack(k := e.key, v := e.value)))
                AS sheets
       FROM newest_ok),
j AS (SELECT f.source_file, m.required, m.expected_sha256, m.expected_size_bytes, d.sha, d.size,
             d.source_file IS NOT NULL AS delivered, coalesce(lc.rows, 0) AS landed_rows, ex.expected_row_count,
             ex.expected_row_count = coalesce(lc.rows, 0) AND ex.sheets = coalesce(list_sort(lc.sheets), []) AS counts_ok
      FROM files f LEFT JOIN source_manifest m USING (source_file) LEFT JOIN d USING (source_file)
      LEFT JOIN lc USING (source_file) LEFT JOIN ex USING (source_file))
SELECT source_file, delivered, sha = expected_sha256 AS sha_ok, size = expected_size_bytes AS size_ok,
       CAST(landed_rows AS BIGINT) AS landed_rows, expected_row_count AS expected_rows, counts_ok,
       CASE WHEN coalesce(required = false AND NOT delivered, false) THEN true
            ELSE coalesce(delivered AND sha = expected_sha256 AND size = expected_size_bytes AND counts_ok, false) END
         AS passed
FROM j
"""
