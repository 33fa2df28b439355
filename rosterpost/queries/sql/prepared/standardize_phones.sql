SELECT row_no, member_id, phone_digits, phone_digits::BIGINT AS cell_phone FROM contacts
