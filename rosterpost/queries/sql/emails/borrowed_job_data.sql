SELECT list_name, email, o.member_id, j.member_id AS job_member_id, j.row_no AS job_row_no,
    EXISTS (SELECT 1 FROM jobs own WHERE own.is_active AND own.member_id = o.member_id) AS has_own_job
FROM owners o JOIN chosen_jobs j USING (list_name, email)
WHERE o.member_id <> j.member_id
