SELECT file_id, record_no, export_name,
    if(header IS NULL, 'too_many_fields', 'bad_integer') AS reason,
    header,
    CASE WHEN header IS NOT NULL THEN text END AS bad_value
FROM accepted_fields LEFT JOIN source_headers USING (export_name, header)
WHERE header IS NULL OR (is_integer AND value IS NOT NULL AND number IS NULL)
QUALIFY row_number() OVER (PARTITION BY file_id, record_no ORDER BY header IS NOT NULL, position) = 1
