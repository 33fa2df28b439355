SELECT row_no, member_id,
    coalesce(strftime(birth_time, '%m-%d-%Y'), '') AS birth_date,
    coalesce(strftime(type_time, '%m-%d-%Y'), '') AS type_date
FROM jobs
