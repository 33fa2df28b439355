SELECT list_name, column_name,
    if(column_name IN ('member_id', 'cell_phone', 'local_code', 'agency_code', 'policy_group'), 'bigint', 'string')
        AS data_type,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = '') AS n_empty,
    count(*) FILTER (value <> '') AS n_filled,
    n_filled / n_rows AS fill_rate
FROM (SELECT COLUMNS(*)::VARCHAR FROM both_lists)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (list_name))))
GROUP BY list_name, column_name
