SELECT * EXCLUDE (row_no) FROM home_addresses
