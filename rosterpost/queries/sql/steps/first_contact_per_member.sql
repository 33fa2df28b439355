SELECT member_id, row_no, first_name, last_name FROM contacts WHERE member_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY member_id)
