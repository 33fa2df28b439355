SELECT * FROM (
    SELECT *,
        unnest([1, 2, 3]) AS slot,
        unnest(['personal', 'personal', 'work']) AS list_name,
        lower(unnest([home_email, external_email, work_email])) AS email
    FROM contacts_of_both_runs
)
WHERE email IS NOT NULL
