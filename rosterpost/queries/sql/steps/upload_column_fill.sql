SELECT coalesce(to_work, name) AS header, count(*) AS n_rows, count(*) FILTER (value <> '') AS n_filled
FROM (SELECT COLUMNS(* EXCLUDE (list_name, row_no))::VARCHAR FROM base_rows WHERE list_name = 'work')
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
LEFT JOIN header_map ON from_work = name
GROUP BY name, to_work
