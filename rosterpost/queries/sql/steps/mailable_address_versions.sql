SELECT row_no, member_id, street, city, state, zip FROM addresses WHERE member_id IS NOT NULL
