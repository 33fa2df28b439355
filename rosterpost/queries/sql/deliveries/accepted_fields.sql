-- The data fields of the accepted files, under their headers; a field too many has none.
SELECT f.*, h.header, CASE WHEN text NOT IN tokens THEN text END AS value,
    CASE WHEN trim(text, blanks) SIMILAR TO '[+-]?\d+' THEN try_cast(trim(text, blanks) AS BIGINT) END AS number
FROM file_fields f
JOIN export_file_check c ON c.file_id = f.file_id AND c.status = 'ok'
LEFT JOIN export_headers h ON h.file_id = f.file_id AND h.position = f.position
CROSS JOIN text_constants
WHERE record_no > 0
