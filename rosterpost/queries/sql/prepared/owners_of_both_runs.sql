SELECT * FROM mentions_of_both_runs
WHERE allows_email IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY run, list_name, email ORDER BY slot, row_no) = 1
