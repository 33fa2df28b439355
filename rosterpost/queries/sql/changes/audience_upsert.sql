WITH audiences AS (
    SELECT run, list_name, email, {
        'member_id': member_id, 'first_name': proper_first, 'last_name': proper_last,
        'cell_phone': CASE WHEN allows_phone IS NOT FALSE THEN phone_digits::BIGINT END
    } AS details
    FROM owners_of_both_runs
)
SELECT list_name, email, unnest(arg_max(details, run)),
    max(run) = 2 AS subscribed,
    min(run) AS first_run,
    if(count(*) = 2 AND count(DISTINCT details) = 1, 1, 2) AS changed_run
FROM audiences GROUP BY list_name, email
