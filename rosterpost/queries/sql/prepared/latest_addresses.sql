SELECT * FROM addresses
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY updated_time DESC NULLS LAST, row_no DESC) = 1
