SELECT member_id, ifnull(COLUMNS('^is_'), 'N') FROM member_roles
