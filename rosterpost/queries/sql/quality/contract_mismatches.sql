WITH by_unit AS (
    SELECT member_id, list_sort(list(DISTINCT contract_code)) AS codes_by_unit
    FROM jobs WHERE is_active AND contract_code IS NOT NULL GROUP BY member_id
), by_name AS (
    SELECT member_id, list_sort(list(DISTINCT contract_code)) AS codes_by_name
    FROM contracts WHERE contract_code IS NOT NULL GROUP BY member_id
)
SELECT *, NOT list_has_any(codes_by_unit, codes_by_name) AS disjoint
FROM by_unit JOIN by_name USING (member_id)
WHERE codes_by_unit <> codes_by_name
