SELECT member_id, bool_or(COLUMNS('^is_'))
FROM (SELECT * EXCLUDE (is_active) FROM flagged_positions)
WHERE member_id IS NOT NULL GROUP BY member_id
