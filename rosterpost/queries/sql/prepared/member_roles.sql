SELECT member_id,
    max('Y') FILTER (role_name = 'president') AS is_president,
    max('Y') FILTER (role_name = 'board_member') AS is_board_member,
    max('Y') FILTER (role_name = 'delegate') AS is_delegate,
    max('Y') FILTER (role_name = 'steward') AS is_steward,
    max('Y') FILTER (role_name = 'officer') AS is_officer
FROM positions JOIN role_titles ON title = position_name
WHERE is_active AND member_id IS NOT NULL
GROUP BY member_id
