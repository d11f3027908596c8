-- uses: gold_firm_scorecard
WITH moves AS (
    SELECT firm_key, firm_flag AS from_flag, coalesce(lead(firm_flag) OVER firm, 'none') AS to_flag,
        lead(initiated_year) OVER firm - initiated_year AS gap,
        count(*) OVER (PARTITION BY firm_flag) AS total
    FROM gold_firm_scorecard WHERE firm_key != 'UNKNOWN'
    WINDOW firm AS (PARTITION BY firm_key ORDER BY initiated_year)
)
SELECT from_flag, to_flag, count(*) AS firm_years, count(DISTINCT firm_key) AS firms,
    firm_years / total AS share, avg(gap) AS avg_gap_years
FROM moves GROUP BY from_flag, to_flag, total
