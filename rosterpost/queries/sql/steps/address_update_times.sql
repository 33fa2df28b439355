SELECT row_no, updated_time AS updated_on FROM addresses
