SELECT o.list_name, email, o.member_id,
    count(DISTINCT m.row_no) AS n_refusing_rows,
    min(m.row_no) AS first_refusing_row,
    bool_or((m.member_id = o.member_id) IS TRUE) AS owner_refused
FROM owners o JOIN mentions m USING (email)
WHERE m.allows_email IS FALSE
GROUP BY ALL
