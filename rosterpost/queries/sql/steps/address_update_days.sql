SELECT row_no, coalesce(strftime(updated_time, '%m-%d-%Y'), '') AS updated_on FROM addresses
