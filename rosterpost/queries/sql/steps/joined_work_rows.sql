SELECT member_id, first_name, last_name, email, cell_phone, in_program,
    r.* EXCLUDE (member_id),
    j.* EXCLUDE (email, row_no, affiliate_id, employee_no),
    h.* EXCLUDE (member_id, row_no),
    w.* EXCLUDE (job_id)
FROM work_contacts
LEFT JOIN program_members USING (member_id)
LEFT JOIN member_roles r USING (member_id)
LEFT JOIN work_jobs j USING (email)
LEFT JOIN home_addresses h USING (member_id)
LEFT JOIN work_addresses w USING (job_id)
