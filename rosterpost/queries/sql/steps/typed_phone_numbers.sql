SELECT row_no, member_id, cell_phone FROM standardize_phones
