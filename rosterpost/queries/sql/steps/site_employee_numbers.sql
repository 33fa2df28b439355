WITH numbers AS (
    SELECT job_id, CASE WHEN trim(employee_no, blanks) SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        THEN try_cast(trim(employee_no, blanks) AS DECIMAL(38, 18)) END AS number
    FROM sites CROSS JOIN text_constants
)
SELECT job_id, CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS employee_no FROM numbers
