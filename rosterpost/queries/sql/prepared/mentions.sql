SELECT * FROM mentions_of_both_runs WHERE run = 2
