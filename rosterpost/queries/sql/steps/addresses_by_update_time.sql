SELECT updated_time, row_no, row_number() OVER (ORDER BY updated_time NULLS LAST, row_no) AS position
FROM addresses WHERE member_id IS NOT NULL
