SELECT * EXCLUDE (is_active) FROM flagged_positions
WHERE is_active AND position_name IN (SELECT title FROM role_titles)
