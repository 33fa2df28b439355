SELECT phone_digits, member_id, proper_first AS first_name, proper_last AS last_name,
    count(DISTINCT member_id) OVER (PARTITION BY phone_digits) AS n_members
FROM contacts WHERE allows_phone IS NOT FALSE AND phone_digits IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY phone_digits ORDER BY row_no) = 1
