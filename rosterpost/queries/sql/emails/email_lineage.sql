SELECT m.row_no, ['home', 'external', 'work'][m.slot] AS slot, m.member_id, email,
    CASE WHEN m.allows_email IS FALSE THEN 'opted_out'
        WHEN o.row_no = m.row_no AND o.slot = m.slot THEN 'kept'
        WHEN o.row_no = m.row_no OR o.member_id = m.member_id THEN 'repeat'
        ELSE 'taken' END AS fate,
    o.row_no AS winner_row_no
FROM mentions m LEFT JOIN owners o USING (list_name, email)
