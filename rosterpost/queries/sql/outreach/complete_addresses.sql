WITH present AS (
    SELECT row_no, blanks, CASE WHEN COLUMNS('street|city|state|zip|bad') NOT IN tokens THEN COLUMNS('street|city|state|zip|bad') END
    FROM member_addresses CROSS JOIN text_constants
), keyed AS (
    SELECT row_no, city, state,
        lower(trim(bad_address, blanks)) IS DISTINCT FROM 'true' AS is_evidence,
        nullif(regexp_replace(lower(trim(street, blanks)), '[[:space:]]+', ' ', 'g'), '') AS street_key,
        lower(trim(city, blanks)) AS city_key,
        nullif(trim(split_part(zip, '-', 1), blanks), '') AS zip_base,
        lpad(zip_base, greatest(length(zip_base), 5)::INTEGER, '0') AS zip_key
    FROM present
), filled AS (
    SELECT member_id, h.street, h.city AS own_city, h.state AS own_state, h.zip AS own_zip,
        coalesce(h.city, (
            SELECT e.city FROM keyed e WHERE e.is_evidence AND e.zip_key = k.zip_key AND e.city IS NOT NULL
            GROUP BY e.city ORDER BY count(*) DESC, e.city LIMIT 1)) AS city,
        coalesce(h.state, (
            SELECT e.state FROM keyed e WHERE e.is_evidence AND e.zip_key = k.zip_key AND e.state IS NOT NULL
            GROUP BY e.state ORDER BY count(*) DESC, e.state LIMIT 1)) AS state,
        coalesce(h.zip, (
            SELECT e.zip_key FROM keyed e
            WHERE e.is_evidence AND e.street_key = k.street_key AND e.city_key = k.city_key AND e.zip_key IS NOT NULL
            GROUP BY e.zip_key ORDER BY count(*) DESC, e.zip_key LIMIT 1)) AS zip
    FROM home_addresses h JOIN keyed k USING (row_no)
    WHERE h.street IS NOT NULL
)
SELECT member_id, street, city, state, zip,
    list_filter([
        CASE WHEN city IS DISTINCT FROM own_city THEN 'city' END,
        CASE WHEN state IS DISTINCT FROM own_state THEN 'state' END,
        CASE WHEN zip IS DISTINCT FROM own_zip THEN 'zip' END
    ], lambda name: name IS NOT NULL) AS filled_columns
FROM filled
