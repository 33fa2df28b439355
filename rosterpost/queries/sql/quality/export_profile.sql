WITH stored AS (
    SELECT 'member_contacts' AS table_name, to_json(t) AS record FROM member_contacts t
    UNION ALL SELECT 'member_jobs', to_json(t) FROM member_jobs t
    UNION ALL SELECT 'member_positions', to_json(t) FROM member_positions t
    UNION ALL SELECT 'member_enrolments', to_json(t) FROM member_enrolments t
    UNION ALL SELECT 'member_addresses', to_json(t) FROM member_addresses t
    UNION ALL SELECT 'job_sites', to_json(t) FROM job_sites t
    UNION ALL SELECT 'member_contracts', to_json(t) FROM member_contracts t
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value FROM stored
)
SELECT table_name, column_name,
    if(column_name IN ('row_no', 'member_id', 'job_id', 'local_code', 'agency_code', 'policy_group'),
        'bigint', 'string') AS data_type,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value IN tokens) AS n_tokens,
    count(*) FILTER (value NOT IN tokens) AS n_filled,
    count(DISTINCT value) FILTER (value NOT IN tokens) AS n_distinct
FROM cells CROSS JOIN text_constants
GROUP BY table_name, column_name
