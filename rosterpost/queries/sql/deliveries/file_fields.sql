-- One row per field of every file that is not cut off; record 0 is the header.
WITH split AS (
    SELECT file_id, export_name,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS records
    FROM export_files
    WHERE len(string_split(content, '"')) % 2 = 1
), records AS (
    SELECT file_id, export_name, generate_subscripts(records, 1) - 1 AS record_no,
        regexp_extract_all(unnest(records) || ',', '("[^"]*"|[^",])*,') AS fields
    FROM split
), fields AS (
    SELECT file_id, export_name, record_no, len(fields) AS width,
        generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM records
)
SELECT * EXCLUDE (field), if(field LIKE '"%",', replace(field[2:-3], '""', '"'), left(field, -1)) AS text
FROM fields
