SELECT work_site_code,
    count(DISTINCT member_id) AS n_members,
    count(DISTINCT member_id) FILTER (is_steward = 'Y') AS n_stewards,
    n_members / nullif(n_stewards, 0) AS members_per_steward
FROM sites LEFT JOIN member_contacts USING (job_id) LEFT JOIN member_roles USING (member_id)
WHERE work_site_code IS NOT NULL
GROUP BY work_site_code
