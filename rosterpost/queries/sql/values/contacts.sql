SELECT * EXCLUDE (run) FROM contacts_of_both_runs WHERE run = 2
