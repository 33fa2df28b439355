SELECT row_no, member_id, first_name, last_name, row_number() OVER (ORDER BY row_no) AS position
FROM contacts QUALIFY position <= 5
