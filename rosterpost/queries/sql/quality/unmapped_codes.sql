WITH used AS (
    SELECT 'unit' AS map_name, unit_code AS from_value, member_id FROM jobs
    UNION ALL SELECT 'member_type', member_type, member_id FROM jobs
    UNION ALL SELECT 'contract', contract_name, member_id FROM contracts
), unmapped AS (
    SELECT map_name, from_value AS source_value, count(*) AS n_rows, count(DISTINCT member_id) AS n_members
    FROM used ANTI JOIN code_maps USING (map_name, from_value)
    WHERE from_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT min(from_value) FROM code_maps m CROSS JOIN text_constants
    WHERE m.map_name = u.map_name AND lower(trim(from_value, blanks)) = lower(trim(source_value, blanks))
) AS suggestion
FROM unmapped u
