SELECT job_id, email, row_no, w.* EXCLUDE (job_id) FROM work_contacts LEFT JOIN work_addresses w USING (job_id)
