WITH present AS (
    SELECT row_no, member_id, blanks,
        CASE WHEN COLUMNS(a.* EXCLUDE (row_no, member_id)) NOT IN tokens
            THEN COLUMNS(a.* EXCLUDE (row_no, member_id)) END
    FROM member_addresses a CROSS JOIN text_constants
), judged AS (
    SELECT *,
        (lower(trim(mail_allowed, blanks)) = 'false' OR lower(trim(bad_address, blanks)) = 'true') IS TRUE
            AS is_suppressed
    FROM present
)
SELECT row_no, member_id, is_suppressed, moment AS updated_time,
    CASE WHEN NOT is_suppressed THEN COLUMNS(['street', 'city', 'state', 'zip']) END
FROM judged LEFT JOIN readable_dates ON text = updated_on
