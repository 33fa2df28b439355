SELECT email, list_name, member_id
FROM owners ANTI JOIN consent_conflicts USING (email) ANTI JOIN malformed_emails USING (email)
WHERE email NOT IN (SELECT email FROM shared_emails WHERE n_members > 10)
QUALIFY list_name = min(list_name) OVER (PARTITION BY email)
