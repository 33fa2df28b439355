SELECT CASE grouping(local_code, agency_code) WHEN 0 THEN 'employer' WHEN 1 THEN 'local' ELSE 'total' END AS level,
    local_code, agency_code,
    count(*) AS n_members,
    count(personal_emails[1]) AS n_personal,
    count(work_emails[1]) AS n_work,
    count((personal_emails || work_emails)[1]) AS n_any_email,
    count(street) AS n_postal,
    count(*) FILTER (in_program) AS n_in_program,
    n_any_email / nullif(n_members, 0) AS email_share
FROM member_directory GROUP BY ROLLUP (local_code, agency_code)
