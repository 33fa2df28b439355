SELECT member_id, position_name, position_active, is_officer FROM flagged_positions
