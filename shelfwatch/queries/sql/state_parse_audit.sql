-- uses: loaded_recalls
-- Doubling every separator lets neighbouring names each have one of their own.
WITH names AS (
    SELECT state, '(^|[^\pL\pN_])' || regexp_escape(spaced) || '($|[^\pL\pN_])' AS pattern, spaced
    FROM (SELECT state, regexp_replace(lower(state_name), '([^\pL\pN_])', '\1\1', 'g') AS spaced
          FROM state_population)
), searches AS (
    SELECT *, coalesce((SELECT string_agg(longer.pattern, '|') FROM names longer
        WHERE longer.spaced != names.spaced AND contains(longer.spaced, names.spaced)), '$^') AS longer_names
    FROM names
), texts AS (
    SELECT states, regexp_extract_all(distribution_pattern, '[\pL\pN_]+') AS words,
        regexp_replace(lower(distribution_pattern), '([^\pL\pN_])', '\1\1', 'g') AS text
    FROM loaded_recalls WHERE is_nationwide = 0
)
SELECT state,
    count(*) FILTER (list_contains(states, state)) AS extracted,
    count(*) FILTER (list_contains(states, state) AND NOT list_contains(words, state)) AS doubtful,
    count(*) FILTER (CASE WHEN NOT list_contains(states, state) AND contains(text, spaced)
        THEN regexp_matches(regexp_replace(text, longer_names, '#', 'g'), pattern) END) AS missed
FROM searches LEFT JOIN texts ON true GROUP BY state
