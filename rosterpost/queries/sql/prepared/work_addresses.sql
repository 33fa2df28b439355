SELECT DISTINCT job_id, policy_group, street AS work_address, work_city, work_county, work_site_code, field_office
FROM sites
