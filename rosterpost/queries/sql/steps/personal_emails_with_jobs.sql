SELECT email, member_id, j.* EXCLUDE (email) FROM personal_contacts LEFT JOIN personal_jobs j USING (email)
