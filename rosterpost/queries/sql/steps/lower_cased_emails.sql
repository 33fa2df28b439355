SELECT row_no, lower(COLUMNS('_email$')) FROM (SELECT * EXCLUDE (allows_email) FROM contacts)
