WITH layouts AS (
    SELECT file_id, list(header) AS headers FROM export_headers GROUP BY file_id
), required AS (
    SELECT export_name, list(header ORDER BY header) AS wanted FROM source_headers GROUP BY export_name
), counts AS (
    SELECT file_id, count(*) AS n_records,
        count(*) FILTER (width < len(headers)) AS n_short, count(*) FILTER (width > len(headers)) AS n_long
    FROM file_fields JOIN layouts USING (file_id) JOIN required USING (export_name)
    WHERE record_no > 0 AND position = 1
    GROUP BY file_id
)
SELECT file_id, export_name,
    CASE WHEN wanted IS NULL THEN 'unknown_export'
        WHEN len(string_split(content, '"')) % 2 = 0 THEN 'cut_off'
        WHEN headers IS NULL THEN 'empty'
        WHEN NOT list_has_all(headers, wanted) THEN 'missing_columns'
        ELSE 'ok' END AS status,
    coalesce([name FOR name IN wanted IF NOT list_contains(headers, name)], []) AS missing_headers,
    coalesce(n_records, 0) AS n_records, coalesce(n_short, 0) AS n_short, coalesce(n_long, 0) AS n_long,
    nullif(min(file_id) OVER (PARTITION BY export_name, content), file_id) AS resent_of
FROM export_files
LEFT JOIN required USING (export_name) LEFT JOIN layouts USING (file_id) LEFT JOIN counts USING (file_id)
