WITH flags AS (
    SELECT run, member_id, unnest(['email', 'phone']) AS channel,
        unnest([allows_email IS FALSE, allows_phone IS FALSE]) AS refuses
    FROM contacts_of_both_runs
), stances AS (
    SELECT run, member_id, channel, bool_or(refuses) AS any_refuses, count(DISTINCT refuses) = 2 AS mixed
    FROM flags GROUP BY ALL
)
SELECT member_id, channel, if(now.any_refuses, 'withdrawn', 'restored') AS change, now.mixed
FROM stances was JOIN stances now USING (member_id, channel)
WHERE was.run = 1 AND now.run = 2 AND was.any_refuses <> now.any_refuses
