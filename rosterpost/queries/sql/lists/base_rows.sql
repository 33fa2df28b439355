SELECT o.list_name, o.row_no, o.member_id, proper_first AS first_name, proper_last AS last_name, o.email,
    CASE WHEN allows_phone IS NOT FALSE THEN phone_digits::BIGINT END AS cell_phone,
    coalesce(in_program, 'N') AS in_program,
    coalesce(is_president, 'N') AS is_president,
    coalesce(is_board_member, 'N') AS is_board_member,
    coalesce(is_delegate, 'N') AS is_delegate,
    coalesce(is_steward, 'N') AS is_steward,
    coalesce(is_officer, 'N') AS is_officer,
    coalesce(strftime(birth_time, '%m-%d-%Y'), '') AS birth_date,
    local_code,
    initials AS member_type,
    coalesce(strftime(type_time, '%m-%d-%Y'), '') AS type_date,
    agency_code, job_class_code, mod_card, agency_name, unit_code, building_name, contract_code, job_active,
    street, city, state, zip,
    w.* EXCLUDE (job_id)
FROM owners o
LEFT JOIN program_members p ON p.member_id = o.member_id
LEFT JOIN member_roles r ON r.member_id = o.member_id
LEFT JOIN chosen_jobs j ON j.list_name = o.list_name AND j.email = o.email
LEFT JOIN home_addresses h ON h.member_id = o.member_id
LEFT JOIN work_addresses w ON w.job_id = o.job_id
