SELECT member_id, row_no, street, city, state, zip FROM latest_addresses
