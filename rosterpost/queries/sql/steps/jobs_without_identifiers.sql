SELECT row_no, local_code, agency_code, type_date, member_type, unit_code, job_class_code, mod_card,
    agency_name, building_name, job_active
FROM jobs
