-- uses: gold_firm_scorecard
WITH calendar AS (
    SELECT firm_key, unnest(generate_series(min(initiated_year), max(initiated_year)))::INT AS initiated_year
    FROM gold_firm_scorecard GROUP BY firm_key
), filled AS (
    SELECT firm_key, initiated_year, coalesce(recalls, 0) AS recalls, coalesce(class_i, 0) AS class_i,
        recalls_rolling_3yr
    FROM calendar LEFT JOIN gold_firm_scorecard USING (firm_key, initiated_year)
)
SELECT * EXCLUDE (recalls_rolling_3yr),
    recalls + lag(recalls, 1, 0) OVER firm + lag(recalls, 2, 0) OVER firm AS recalls_calendar_3yr,
    recalls - lag(recalls) OVER firm AS change_from_prev_year,
    recalls_rolling_3yr
FROM filled WINDOW firm AS (PARTITION BY firm_key ORDER BY initiated_year)
