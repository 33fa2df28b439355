WITH records AS (
    SELECT run, member_id, job_id,
        [phone_digits, allows_email::VARCHAR, lower(external_email), first_name,
         lower(home_email), last_name, allows_phone::VARCHAR, lower(work_email)] AS compared
    FROM contacts_of_both_runs WHERE member_id IS NOT NULL AND job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, member_id, job_id ORDER BY row_no) = 1
), paired AS (
    SELECT member_id, job_id, max(compared) FILTER (run = 1) AS was, max(compared) FILTER (run = 2) AS now
    FROM records GROUP BY ALL
)
SELECT member_id, job_id,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter(
        ['cell_phone', 'email_allowed', 'external_email', 'first_name',
         'home_email', 'last_name', 'phone_allowed', 'work_email'],
        lambda name, i: was IS NOT NULL AND now IS NOT NULL AND was[i] IS DISTINCT FROM now[i]
    ) AS changed_columns
FROM paired WHERE was IS DISTINCT FROM now
