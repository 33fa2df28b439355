SELECT DISTINCT member_id FROM member_contacts WHERE member_id IS NOT NULL
