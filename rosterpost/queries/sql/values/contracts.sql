WITH present AS (
    SELECT member_id, CASE WHEN COLUMNS('contract') NOT IN tokens THEN COLUMNS('contract') END
    FROM member_contracts CROSS JOIN text_constants
)
SELECT present.*, to_value AS contract_code
FROM present LEFT JOIN code_maps ON map_name = 'contract' AND from_value = contract_name
