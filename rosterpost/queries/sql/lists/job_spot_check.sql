SELECT 'contact' AS source, job_id, * EXCLUDE (job_id, row_no) FROM personal_contacts WHERE job_id = 78674
UNION ALL BY NAME
SELECT 'site' AS source, * FROM work_addresses WHERE job_id = 78674
