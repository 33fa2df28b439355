SELECT row_no, member_id, proper_first AS first_name, proper_last AS last_name FROM contacts
