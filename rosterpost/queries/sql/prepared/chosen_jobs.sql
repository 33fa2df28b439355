SELECT * FROM (
    SELECT *,
        unnest([1, 2, 3]) AS slot,
        unnest(['personal', 'personal', 'work']) AS list_name,
        lower(unnest([home_email, external_email, work_email])) AS email
    FROM jobs WHERE is_active
)
WHERE email IS NOT NULL
QUALIFY 1 = CASE list_name
    WHEN 'personal' THEN row_number() OVER (PARTITION BY list_name, email ORDER BY slot, row_no)
    ELSE row_number() OVER (PARTITION BY list_name, email ORDER BY type_time DESC NULLS LAST, row_no DESC)
END
