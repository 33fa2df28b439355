SELECT * EXCLUDE (list_name) FROM both_lists WHERE list_name = 'work'
