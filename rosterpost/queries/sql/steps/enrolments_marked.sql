SELECT member_id, CASE WHEN program_active NOT IN tokens THEN program_active END AS program_active, 'Y' AS in_program
FROM member_enrolments CROSS JOIN text_constants
