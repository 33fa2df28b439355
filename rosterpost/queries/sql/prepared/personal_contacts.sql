SELECT email, row_no, member_id, job_id, first_name, last_name,
    CASE WHEN allows_phone IS NOT FALSE THEN cell_phone END AS cell_phone
FROM owners WHERE list_name = 'personal'
