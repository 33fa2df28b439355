SELECT email, count(DISTINCT m.member_id) AS n_members, count(DISTINCT m.row_no) AS n_rows,
    p.member_id AS personal_owner, w.member_id AS work_owner
FROM mentions m LEFT JOIN personal_contacts p USING (email) LEFT JOIN work_contacts w USING (email)
GROUP BY ALL
HAVING n_members >= 2
