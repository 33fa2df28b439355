WITH states AS (
    SELECT * FROM jobs WHERE member_id IS NOT NULL AND type_time IS NOT NULL AND initials IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY member_id, type_time)
), steps AS (
    SELECT member_id, year(type_time)::INTEGER AS move_year,
        lag(initials) OVER (PARTITION BY member_id ORDER BY type_time) AS from_type, initials AS to_type
    FROM states
)
SELECT move_year, from_type, to_type, count(*) AS n_moves, count(DISTINCT member_id) AS n_members
FROM steps WHERE from_type <> to_type GROUP BY ALL
