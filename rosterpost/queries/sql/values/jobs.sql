WITH present AS (
    SELECT row_no, member_id, local_code, agency_code, blanks,
        CASE WHEN COLUMNS(j.* EXCLUDE (row_no, member_id, local_code, agency_code)) NOT IN tokens
            THEN COLUMNS(j.* EXCLUDE (row_no, member_id, local_code, agency_code)) END
    FROM member_jobs j CROSS JOIN text_constants
)
SELECT p.* EXCLUDE (blanks),
    lower(trim(job_active, blanks)) IS DISTINCT FROM 'false' AS is_active,
    units.to_value AS contract_code,
    types.to_value AS initials,
    born.moment AS birth_time,
    typed.moment AS type_time,
    CASE WHEN trim(employee_no, blanks) SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(trim(employee_no, blanks) AS DECIMAL(38, 18)) END AS employee_decimal,
    CASE WHEN employee_decimal = floor(employee_decimal)
        THEN try_cast(employee_decimal AS BIGINT) END AS employee_number
FROM present p
LEFT JOIN code_maps units ON units.map_name = 'unit' AND units.from_value = unit_code
LEFT JOIN code_maps types ON types.map_name = 'member_type' AND types.from_value = member_type
LEFT JOIN readable_dates born ON born.text = birth_date
LEFT JOIN readable_dates typed ON typed.text = type_date
