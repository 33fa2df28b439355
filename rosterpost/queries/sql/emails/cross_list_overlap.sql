SELECT email, p.member_id AS personal_owner, w.member_id AS work_owner,
    (p.member_id = w.member_id) IS TRUE AS same_member
FROM personal_contacts p JOIN work_contacts w USING (email)
