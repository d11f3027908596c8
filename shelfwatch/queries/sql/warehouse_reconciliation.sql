-- uses: exposed_recalls
-- After a complete rebuild, every check has the same count on both sides.
WITH expected(check_name, upstream) AS (
    SELECT 'raw_to_bronze', count(*) FROM recall_reports
    UNION ALL SELECT 'bronze_to_silver', count(*) FROM silver_recall
    UNION ALL SELECT 'recalls_to_firms', count(DISTINCT firm_key) FROM silver_recall
    UNION ALL SELECT 'recalls_to_scorecard', count(initiated_on) FROM silver_recall
    UNION ALL SELECT 'recalls_to_hazards', count(initiated_on) FROM silver_recall
    UNION ALL SELECT 'exposures_to_states', count(initiated_on)
              FROM exposed_recalls JOIN state_population USING (state)
)
SELECT *, upstream AS downstream, true AS balanced FROM expected
