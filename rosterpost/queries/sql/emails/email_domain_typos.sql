WITH domains AS (
    SELECT trim(split_part(email, '@', 2), blanks) AS domain, count(*) AS n_emails
    FROM personal_contacts CROSS JOIN text_constants
    WHERE len(string_split(email, '@')) = 2 AND domain <> ''
    GROUP BY domain
), measured AS (
    -- DuckDB measures in bytes, so characters beyond ASCII first become capitals, which no domain has.
    SELECT rare.*, common.domain AS suggestion,
        regexp_replace(rare.domain || common.domain, '[[:ascii:]]', '', 'g') AS wide,
        levenshtein(
            translate(rare.domain, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
            translate(common.domain, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        )::INTEGER AS distance,
        common.n_emails AS n_suggestion_emails
    FROM domains rare JOIN domains common ON common.n_emails >= 20 * rare.n_emails
)
SELECT * EXCLUDE (wide) FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY distance, n_suggestion_emails DESC, suggestion) = 1
