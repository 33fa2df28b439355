SELECT row_no, member_id, first_name, last_name, work_email FROM contacts WHERE work_email IS NOT NULL
