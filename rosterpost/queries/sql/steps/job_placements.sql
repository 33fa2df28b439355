SELECT row_no, local_code, agency_code, unit_code FROM jobs
