SELECT list_name, email, member_id,
    CASE WHEN email <> trim(email, blanks) THEN 'padded'
        WHEN len(string_split(email, '@')) <> 2 OR email LIKE '@%' THEN 'at_sign'
        WHEN regexp_matches(email, '[[:space:]]') THEN 'inner_space'
        WHEN split_part(email, '@', 2) NOT LIKE '%.%'
            OR list_contains(string_split(split_part(email, '@', 2), '.'), '') THEN 'domain'
        WHEN length(email) > 254 THEN 'too_long' END AS problem
FROM owners CROSS JOIN text_constants
WHERE problem IS NOT NULL
