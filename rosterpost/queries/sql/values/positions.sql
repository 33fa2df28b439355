SELECT member_id,
    CASE WHEN COLUMNS('position') NOT IN tokens THEN COLUMNS('position') END,
    lower(trim(p.position_active, blanks)) IS NOT DISTINCT FROM 'true' AS is_active
FROM member_positions p CROSS JOIN text_constants
