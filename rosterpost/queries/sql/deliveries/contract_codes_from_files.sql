WITH loaded AS (
    SELECT file_id, record_no,
        max(number) FILTER (header = 'Short #') AS member_id,
        max(value) FILTER (header = 'Contract.1') AS contract_name
    FROM accepted_fields ANTI JOIN export_quarantine USING (file_id, record_no)
    WHERE export_name = 'member_contracts'
    GROUP BY file_id, record_no
)
SELECT loaded.*, to_value AS contract_code
FROM loaded LEFT JOIN code_maps ON map_name = 'contract' AND from_value = contract_name
