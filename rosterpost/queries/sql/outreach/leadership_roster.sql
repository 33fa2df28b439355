WITH held AS (
    SELECT DISTINCT member_id, role_name
    FROM positions JOIN role_titles ON title = position_name
    WHERE is_active AND member_id IS NOT NULL
)
SELECT member_id, role_name, local_code, first_name, last_name,
    coalesce(personal_emails[1], work_emails[1]) AS email,
    count(*) OVER (PARTITION BY local_code, role_name) AS n_holders
FROM held LEFT JOIN member_directory USING (member_id)
