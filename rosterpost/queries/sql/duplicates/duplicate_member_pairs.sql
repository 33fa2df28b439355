WITH names AS (
    SELECT member_id, lower(trim(COLUMNS(['first_name', 'last_name']), blanks))
    FROM contacts CROSS JOIN text_constants
    QUALIFY row_no = min(row_no) OVER (PARTITION BY member_id)
), people AS (
    SELECT * FROM names JOIN (
        SELECT member_id, arg_min(birth_time, row_no)::DATE AS birth_day FROM jobs GROUP BY member_id
    ) USING (member_id)
    WHERE first_name <> '' AND last_name <> '' AND birth_day <> DATE '1900-01-01'
), candidates AS (
    SELECT a.member_id AS member_a, b.member_id AS member_b, birth_day,
        if(a.first_name = b.first_name, a.last_name, a.first_name) AS name_a,
        if(a.first_name = b.first_name, b.last_name, b.first_name) AS name_b,
        -- DuckDB measures in bytes, so each character of the two names is first given a byte of its own.
        array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS alphabet,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM people a JOIN people b USING (birth_day)
    WHERE a.member_id < b.member_id AND (a.first_name = b.first_name OR a.last_name = b.last_name)
)
SELECT member_a, member_b, birth_day,
    levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes))::INTEGER AS name_distance
FROM candidates WHERE name_distance <= 2
