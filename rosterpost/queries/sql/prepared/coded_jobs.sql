SELECT row_no, member_id, unit_code, contract_code, initials AS member_type, employee_number AS employee_no
FROM jobs
