SELECT DISTINCT member_id, 'Y' AS in_program FROM member_enrolments WHERE member_id IS NOT NULL
