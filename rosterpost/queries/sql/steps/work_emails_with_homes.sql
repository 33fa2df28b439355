SELECT email, c.row_no, member_id, street, city, state, zip
FROM work_contacts c LEFT JOIN home_addresses USING (member_id)
