WITH flags AS (
    SELECT 'email_allowed' AS column_name, email_allowed AS text FROM member_contacts
    UNION ALL SELECT 'phone_allowed', phone_allowed FROM member_contacts
    UNION ALL SELECT 'job_active', job_active FROM member_jobs
    UNION ALL SELECT 'position_active', position_active FROM member_positions
    UNION ALL SELECT 'program_active', program_active FROM member_enrolments
    UNION ALL SELECT 'mail_allowed', mail_allowed FROM member_addresses
    UNION ALL SELECT 'bad_address', bad_address FROM member_addresses
)
SELECT column_name,
    CASE WHEN text NOT IN tokens THEN text END AS spelling,
    MAP {'true': true, 'false': false}[lower(trim(text, blanks))] AS reading,
    count(*) AS n_rows
FROM flags CROSS JOIN text_constants
GROUP BY ALL
