SELECT row_no, unit_code, contract_code FROM jobs
