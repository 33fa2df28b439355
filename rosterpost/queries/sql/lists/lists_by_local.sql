SELECT list_name, local_code,
    count(*) AS n_rows, count(DISTINCT email) AS n_emails, count(DISTINCT member_id) AS n_members
FROM both_lists GROUP BY ALL
