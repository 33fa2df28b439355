WITH per_column AS (
    SELECT job_id, name, count(*) AS n_addresses, count(DISTINCT [value]) AS n_values
    FROM (SELECT * REPLACE (policy_group::VARCHAR AS policy_group) FROM work_addresses)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (job_id))))
    GROUP BY ALL
)
SELECT job_id, n_addresses, list(name ORDER BY name) AS differing_columns
FROM per_column WHERE job_id IS NOT NULL AND n_values > 1
GROUP BY ALL
