WITH members AS (
    SELECT member_id, arg_min(proper_first, row_no) AS first_name, arg_min(proper_last, row_no) AS last_name
    FROM contacts WHERE member_id IS NOT NULL GROUP BY member_id
), current_jobs AS (
    SELECT * FROM jobs WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY type_time DESC NULLS LAST, row_no DESC) = 1
)
SELECT m.*,
    list_sort(ARRAY(SELECT email FROM personal_contacts p WHERE p.member_id = m.member_id)) AS personal_emails,
    list_sort(ARRAY(SELECT email FROM work_contacts w WHERE w.member_id = m.member_id)) AS work_emails,
    list_sort(list_distinct(ARRAY(SELECT c.contract_code FROM contracts c WHERE c.member_id = m.member_id)))
        AS contract_codes,
    local_code, agency_code, initials AS member_type,
    member_id IN (SELECT member_id FROM program_members) AS in_program,
    street, city, state, zip
FROM members m LEFT JOIN current_jobs USING (member_id) LEFT JOIN home_addresses USING (member_id)
