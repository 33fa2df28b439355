WITH names AS (
    SELECT file_id, position, export_name, text AS raw_header, trim(text, blanks) AS stripped
    FROM file_fields CROSS JOIN text_constants WHERE record_no = 0
)
SELECT * EXCLUDE (stripped),
    concat(stripped, '.' || nullif(row_number() OVER (PARTITION BY file_id, stripped ORDER BY position) - 1, 0))
        AS header
FROM names
