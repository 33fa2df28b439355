SELECT * EXCLUDE (is_active) FROM positions WHERE is_active
