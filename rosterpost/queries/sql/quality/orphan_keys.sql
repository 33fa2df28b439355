WITH keys AS (
    SELECT 'member_jobs' AS table_name, member_id AS id FROM member_jobs
    UNION ALL SELECT 'member_positions', member_id FROM member_positions
    UNION ALL SELECT 'member_enrolments', member_id FROM member_enrolments
    UNION ALL SELECT 'member_addresses', member_id FROM member_addresses
    UNION ALL SELECT 'member_contracts', member_id FROM member_contracts
    UNION ALL SELECT 'job_sites', job_id FROM job_sites
), counts AS (
    SELECT table_name, id, count(*) AS n FROM keys GROUP BY ALL
), known AS (
    SELECT DISTINCT table_name, if(table_name = 'job_sites', job_id, member_id) AS id, true AS is_known
    FROM member_contacts CROSS JOIN (SELECT DISTINCT table_name FROM keys)
    WHERE id IS NOT NULL
)
SELECT table_name,
    sum(n)::BIGINT AS n_rows,
    sum(if(id IS NULL, n, 0))::BIGINT AS n_null_keys,
    sum(if(id IS NOT NULL AND is_known IS NULL, n, 0))::BIGINT AS n_orphan_rows,
    count(id) FILTER (is_known IS NULL) AS n_orphan_keys,
    count(id) FILTER (n IS NULL) AS n_uncovered_keys,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_key
FROM counts FULL JOIN known USING (table_name, id)
GROUP BY table_name
