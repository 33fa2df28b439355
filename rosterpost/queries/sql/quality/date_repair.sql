WITH dates AS (
    SELECT 'birth_date' AS column_name, row_no, member_id, birth_date AS raw_value FROM member_jobs
    UNION ALL SELECT 'type_date', row_no, member_id, type_date FROM member_jobs
    UNION ALL SELECT 'updated_on', row_no, member_id, updated_on FROM member_addresses
)
SELECT dates.*,
    CASE WHEN trim(raw_value, blanks) SIMILAR TO '\d{1,5}' THEN 'serial'
        WHEN moment IS NULL THEN 'unreadable'
        WHEN moment >= DATE '2026-01-01' THEN 'future' END AS problem,
    CASE WHEN problem = 'serial' THEN DATE '1899-12-30' + trim(raw_value, blanks)::INTEGER END AS repaired
FROM dates LEFT JOIN readable_dates ON text = raw_value CROSS JOIN text_constants
WHERE raw_value NOT IN tokens AND problem IS NOT NULL
