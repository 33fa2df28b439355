SELECT email, row_no, birth_date, affiliate_id, local_code, employee_number AS employee_no,
    initials AS member_type, type_date, agency_code, job_class_code, mod_card, agency_name, unit_code,
    building_name, contract_code, job_active
FROM chosen_jobs WHERE list_name = 'personal'
