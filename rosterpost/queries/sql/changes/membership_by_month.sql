WITH dated AS (
    SELECT * FROM jobs WHERE member_id IS NOT NULL AND type_time < TIMESTAMP '2026-01-01'
), months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(type_time)), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)))
        AS month_end
    FROM dated
), standing AS (
    SELECT month_end, local_code, initials
    FROM months JOIN dated ON type_time::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, member_id ORDER BY type_time DESC, row_no DESC) = 1
)
SELECT month_end, local_code, initials AS member_type, count(*) AS n_members,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end, local_code) AS local_share
FROM standing GROUP BY month_end, local_code, initials
