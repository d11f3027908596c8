-- uses: silver_firm, gold_firm_scorecard, gold_state_year, gold_hazard_month
SELECT 'bronze_enforcement' AS table_name, count(*) AS row_count FROM recall_reports
UNION ALL SELECT 'dim_state', count(*) FROM state_population
UNION ALL SELECT 'silver_recall', count(*) FROM silver_recall
UNION ALL SELECT 'silver_firm', count(*) FROM silver_firm
UNION ALL SELECT 'silver_exposure', count(*) FROM silver_exposure
UNION ALL SELECT 'gold_firm_scorecard', count(*) FROM gold_firm_scorecard
UNION ALL SELECT 'gold_state_year', count(*) FROM gold_state_year
UNION ALL SELECT 'gold_hazard_month', count(*) FROM gold_hazard_month
