SELECT member_id, CASE WHEN lower(trim(program_active, blanks)) = 'true' THEN 'Y' END AS program_active
FROM member_enrolments CROSS JOIN text_constants
