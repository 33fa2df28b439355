SELECT row_no, c.first_name AS entered_first_name, c.last_name AS entered_last_name,
    proper_first AS first_name, proper_last AS last_name
FROM contacts c
