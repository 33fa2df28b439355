SELECT row_no, allows_email AS email_allowed, allows_phone AS phone_allowed FROM contacts
