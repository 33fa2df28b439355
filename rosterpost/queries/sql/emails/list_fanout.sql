SELECT member_id,
    count(DISTINCT email) FILTER (list_name = 'personal') AS n_personal_emails,
    count(DISTINCT email) FILTER (list_name = 'work') AS n_work_emails,
    count(*) FILTER (list_name = 'personal') AS n_personal_rows,
    count(*) FILTER (list_name = 'work') AS n_work_rows
FROM both_lists WHERE member_id IS NOT NULL
GROUP BY member_id
HAVING n_personal_rows > n_personal_emails OR n_work_rows > n_work_emails
