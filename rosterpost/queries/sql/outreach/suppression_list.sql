WITH held AS (
    SELECT 'email' AS channel, email AS contact, member_id, allows_email IS FALSE AS refuses FROM mentions
    UNION ALL
    SELECT 'phone', phone_digits, member_id, allows_phone IS FALSE FROM contacts WHERE phone_digits IS NOT NULL
)
SELECT channel, contact, count(DISTINCT member_id) FILTER (refuses) AS n_members, bool_or(NOT refuses) AS also_allowed
FROM held GROUP BY channel, contact HAVING bool_or(refuses)
