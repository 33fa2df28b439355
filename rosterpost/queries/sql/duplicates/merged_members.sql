WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([member_a, member_b]) AS source, unnest([member_b, member_a]) AS target
    FROM duplicate_member_pairs
), reached (origin, member_id) AS (
    SELECT DISTINCT source, source FROM links
    UNION
    SELECT origin, target FROM reached JOIN links ON source = member_id WHERE target > origin
), grouped AS (
    SELECT member_id, min(origin) AS survivor_id FROM reached GROUP BY member_id
), merged AS (
    SELECT survivor_id, list_sort(list(DISTINCT member_id)) AS member_ids,
        arg_min(proper_first, row_no) AS first_name, arg_min(proper_last, row_no) AS last_name,
        bool_or(allows_email IS FALSE) AS email_refused
    FROM grouped JOIN contacts USING (member_id) GROUP BY survivor_id
), owned AS (
    SELECT survivor_id, list_sort(list(DISTINCT email)) AS emails
    FROM grouped JOIN owners USING (member_id) GROUP BY survivor_id
)
SELECT merged.*, if(email_refused, [], coalesce(emails, [])) AS emails
FROM merged LEFT JOIN owned USING (survivor_id)
