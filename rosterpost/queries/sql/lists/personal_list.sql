SELECT member_id, first_name, last_name, cell_phone,
    * EXCLUDE (list_name, member_id, first_name, last_name, cell_phone)
FROM both_lists WHERE list_name = 'personal'
