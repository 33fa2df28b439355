SELECT row_no, row_number() OVER (ORDER BY type_time NULLS LAST, row_no) AS position, member_id, type_time
FROM jobs WHERE is_active
