SELECT file_id, record_no,
    max(number) FILTER (header = 'Short #') AS member_id,
    max(number) FILTER (header = 'Job ID') AS job_id,
    max(value) FILTER (header = 'First Name') AS first_name,
    max(value) FILTER (header = 'Last Name') AS last_name,
    max(value) FILTER (header = 'Home Email') AS home_email,
    max(value) FILTER (header = 'External Email') AS external_email,
    max(value) FILTER (header = 'Work Email') AS work_email,
    max(value) FILTER (header = 'Cell Phone') AS cell_phone,
    max(value) FILTER (header = 'Email Allowed') AS email_allowed,
    max(value) FILTER (header = 'Phone Allowed') AS phone_allowed
FROM accepted_fields ANTI JOIN export_quarantine USING (file_id, record_no)
WHERE export_name = 'member_contacts'
GROUP BY file_id, record_no
