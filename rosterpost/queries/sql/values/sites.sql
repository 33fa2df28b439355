SELECT job_id, policy_group,
    CASE WHEN COLUMNS(s.* EXCLUDE (job_id, policy_group)) NOT IN tokens
        THEN COLUMNS(s.* EXCLUDE (job_id, policy_group)) END
FROM job_sites s CROSS JOIN text_constants
