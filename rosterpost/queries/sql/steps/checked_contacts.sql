SELECT * FROM member_contacts
