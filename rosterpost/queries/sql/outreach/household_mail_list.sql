WITH keyed AS (
    SELECT *,
        regexp_replace(lower(trim(street, blanks)), '[[:space:]]+', ' ', 'g') AS street_key,
        trim(split_part(zip, '-', 1), blanks) AS zip_base,
        repeat('0', 5 - length(zip_base)) || zip_base AS zip_key
    FROM home_addresses CROSS JOIN text_constants
)
SELECT street_key, zip_key, count(*) OVER household AS n_members, member_id, street, city, state, zip
FROM keyed WHERE street_key <> '' AND zip_base <> ''
WINDOW household AS (PARTITION BY street_key, zip_key)
QUALIFY member_id = min(member_id) OVER household
