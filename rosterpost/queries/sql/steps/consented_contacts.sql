SELECT row_no,
    CASE WHEN allows_email IS NOT FALSE THEN COLUMNS(['home_email', 'external_email', 'work_email']) END,
    CASE WHEN allows_phone IS NOT FALSE THEN cell_phone END AS cell_phone
FROM contacts
