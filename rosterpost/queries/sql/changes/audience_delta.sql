SELECT list_name, email,
    CASE WHEN first_run = 2 THEN 'add' WHEN subscribed THEN 'update' ELSE 'remove' END AS action,
    member_id, first_name, last_name, cell_phone
FROM audience_upsert WHERE changed_run = 2
