SELECT column_name, data_type, n_rows, n_null + n_tokens AS n_null, 0::BIGINT AS n_empty, n_filled,
    n_filled / n_rows AS fill_rate
FROM export_profile WHERE table_name = 'job_sites'
