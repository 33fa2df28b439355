SELECT member_id, first_name, last_name, cell_phone,
    * EXCLUDE (list_name, row_no, member_id, first_name, last_name, cell_phone)
FROM base_rows WHERE list_name = 'personal'
