SELECT * FROM sites WHERE job_id = 78674
