-- uses: gold_firm_scorecard, gold_state_year, gold_hazard_month
SELECT 'firm' AS mart, firm_key AS subject, initiated_year, NULL::INT AS initiated_month, recalls,
    class_i, example_name, n_name_variants, class_i_pct, recalls_rolling_3yr, firm_flag
FROM gold_firm_scorecard
UNION ALL BY NAME
SELECT 'state' AS mart, state AS subject, initiated_year, recall_exposures AS recalls,
    class_i_exposures AS class_i, pop_k, exposures_per_million
FROM gold_state_year
UNION ALL BY NAME
SELECT 'hazard' AS mart, hazard_tag AS subject, * EXCLUDE (hazard_tag, avg_days_to_classify)
FROM gold_hazard_month
