WITH RECURSIVE held AS (
    SELECT member_id, 'email' AS kind, trim(email, blanks) AS identifier
    FROM mentions CROSS JOIN text_constants WHERE list_name = 'personal'
    UNION
    SELECT member_id, 'phone', phone_digits FROM contacts
), linking AS (
    SELECT * FROM held WHERE member_id IS NOT NULL AND identifier <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, identifier) BETWEEN 2 AND 10
), links AS MATERIALIZED (
    SELECT DISTINCT a.member_id AS source, b.member_id AS target
    FROM linking a JOIN linking b USING (kind, identifier)
), reached (origin, member_id) AS (
    SELECT DISTINCT member_id, member_id FROM member_contacts
    WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT source FROM links WHERE target < source)
    UNION
    SELECT origin, target FROM reached JOIN links ON source = member_id WHERE target > origin
)
SELECT member_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY member_id
