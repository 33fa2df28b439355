WITH texts AS (
    SELECT birth_date AS text FROM member_jobs
    UNION SELECT type_date FROM member_jobs
    UNION SELECT updated_on FROM member_addresses
), stripped AS (
    SELECT text, trim(text, blanks) AS s FROM texts CROSS JOIN text_constants
), parsed AS (
    SELECT text, CASE
        WHEN s SIMILAR TO '\d{8}' THEN try_strptime(s, '%Y%m%d')
        WHEN s SIMILAR TO '\d\d?/\d\d?/\d\d'
            THEN try_strptime(s[:-3] || if(s[-2:] < '60', '20', '19') || s[-2:], '%m/%d/%Y')
        ELSE try_strptime(s, [
            '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d',
            '%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p',
            '%m-%d-%Y', '%d/%m/%Y', '%B %d, %Y', '%b %d, %Y', '%d-%b-%Y'
        ])
    END AS moment
    FROM stripped
)
SELECT * FROM parsed WHERE year(moment) BETWEEN 1678 AND 2261
