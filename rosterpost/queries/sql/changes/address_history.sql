WITH versions AS (
    SELECT * FROM addresses WHERE member_id IS NOT NULL AND updated_time IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY member_id, updated_time)
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY member_id ORDER BY updated_time)
        - row_number() OVER (PARTITION BY member_id, street, city, state, zip ORDER BY updated_time) AS period
    FROM versions
)
SELECT member_id,
    min(updated_time) AS valid_from,
    lead(min(updated_time)) OVER (PARTITION BY member_id ORDER BY min(updated_time)) AS valid_to,
    street, city, state, zip,
    count(*) AS n_versions
FROM numbered GROUP BY member_id, street, city, state, zip, period
