SELECT * FROM owners_of_both_runs WHERE run = 2
