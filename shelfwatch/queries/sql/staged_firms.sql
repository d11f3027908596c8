-- uses: staged_recalls
WITH usual_state AS (
    SELECT stage, firm_key, firm_state FROM staged_recalls WHERE firm_state IS NOT NULL
    GROUP BY stage, firm_key, firm_state
    QUALIFY row_number() OVER (PARTITION BY stage, firm_key ORDER BY count(*) DESC, firm_state) = 1
), names AS (
    SELECT stage, firm_key,
        first(recalling_firm_raw ORDER BY recalling_firm_raw IS NULL, arrival) AS example_name,
        count(DISTINCT recalling_firm_raw) AS n_name_variants
    FROM staged_recalls GROUP BY ALL
)
SELECT * FROM names LEFT JOIN usual_state USING (stage, firm_key)
