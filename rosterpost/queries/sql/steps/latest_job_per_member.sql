SELECT member_id, member_type, type_date FROM jobs WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY type_time DESC NULLS LAST, row_no DESC) = 1
