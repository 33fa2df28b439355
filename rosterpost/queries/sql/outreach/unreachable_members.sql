WITH reasons AS (
    SELECT member_id,
        CASE WHEN count(coalesce(home_email, external_email, work_email)) = 0 THEN 'none_on_file'
            WHEN count(coalesce(home_email, external_email, work_email)) FILTER (allows_email IS NOT FALSE) = 0
                THEN 'refused'
            ELSE 'taken' END AS email_reason,
        CASE WHEN count(phone_digits) = 0 THEN 'none_on_file'
            WHEN count(phone_digits) FILTER (allows_phone IS NOT FALSE) = 0 THEN 'refused'
            ELSE 'taken' END AS phone_reason
    FROM contacts WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT reasons.*, if(is_suppressed, 'suppressed', 'none_on_file') AS mail_reason
FROM reasons
ANTI JOIN owners USING (member_id)
ANTI JOIN text_message_list USING (member_id)
LEFT JOIN latest_addresses USING (member_id)
WHERE street IS NULL
