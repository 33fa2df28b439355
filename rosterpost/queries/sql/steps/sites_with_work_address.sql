SELECT *, street AS work_address FROM sites
