-- uses: exposed_recalls, gold_firm_scorecard
SELECT state, firm_flag, count(*) AS exposures, count(*) FILTER (is_class_i = 1) AS class_i_exposures,
    count(DISTINCT firm_key) AS firms, 1000 * exposures / nullif(pop_k, 0) AS exposures_per_million
FROM exposed_recalls
JOIN state_population USING (state)
JOIN gold_firm_scorecard USING (firm_key, initiated_year)
GROUP BY state, pop_k, firm_flag
