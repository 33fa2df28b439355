WITH both_runs AS (
    SELECT 1 AS run, * FROM prior_contacts
    UNION ALL
    SELECT 2 AS run, * FROM member_contacts
), present AS (
    SELECT run, row_no, member_id, job_id, blanks,
        CASE WHEN COLUMNS('name|email|phone') NOT IN tokens THEN COLUMNS('name|email|phone') END
    FROM both_runs CROSS JOIN text_constants
)
SELECT * EXCLUDE (blanks),
    MAP {'true': true, 'false': false}[lower(trim(email_allowed, blanks))] AS allows_email,
    MAP {'true': true, 'false': false}[lower(trim(phone_allowed, blanks))] AS allows_phone,
    coalesce(upper(lower(first_name)[1]) || lower(first_name)[2:], '') AS proper_first,
    coalesce(upper(lower(last_name)[1]) || lower(last_name)[2:], '') AS proper_last,
    regexp_replace(regexp_replace(cell_phone, '(ext\.?|x)[[:space:]]*[0-9]+', '', 'gi'), '[^0-9]', '', 'g')
        AS all_digits,
    CASE length(all_digits) WHEN 10 THEN '1' || all_digits WHEN 11 THEN all_digits END AS phone_digits
FROM present
