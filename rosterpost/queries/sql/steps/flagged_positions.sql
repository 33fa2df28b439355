WITH with_roles AS (
    SELECT *, ARRAY(SELECT role_name FROM role_titles WHERE title = position_name) AS roles FROM positions
)
SELECT * EXCLUDE (roles),
    'president' IN roles AS is_president,
    'board_member' IN roles AS is_board_member,
    'delegate' IN roles AS is_delegate,
    'steward' IN roles AS is_steward,
    'officer' IN roles AS is_officer
FROM with_roles
