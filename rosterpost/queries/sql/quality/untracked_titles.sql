WITH untracked AS (
    SELECT position_name, count(DISTINCT member_id) AS n_members,
        count(DISTINCT member_id) FILTER (member_id NOT IN (SELECT member_id FROM member_roles)) AS n_unflagged
    FROM positions
    WHERE is_active AND position_name NOT IN (SELECT title FROM role_titles)
    GROUP BY position_name
), measured AS (
    -- DuckDB measures in bytes. No title has a character beyond ASCII, so each may become one byte.
    SELECT untracked.*, title,
        levenshtein(regexp_replace(lower(trim(position_name, blanks)), '[^[:ascii:]]', '?', 'g'), lower(title)) AS edits
    FROM untracked CROSS JOIN role_titles CROSS JOIN text_constants
)
SELECT position_name, n_members, n_unflagged,
    CASE WHEN edits <= 2 THEN title END AS nearest_title,
    CASE WHEN edits <= 2 THEN edits::INTEGER END AS distance
FROM measured
QUALIFY row_number() OVER (PARTITION BY position_name ORDER BY edits, title) = 1
