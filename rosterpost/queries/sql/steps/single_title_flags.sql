SELECT * EXCLUDE (is_active, is_officer) FROM flagged_positions
