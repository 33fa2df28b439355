SELECT row_no, member_id, coalesce(in_program, 'N') AS in_program
FROM member_contacts LEFT JOIN program_members USING (member_id)
