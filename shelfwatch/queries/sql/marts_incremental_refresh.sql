-- uses: gold_firm_scorecard
WITH changed AS (
    SELECT * EXCLUDE (stage) FROM staged_scorecards WHERE stage = 'after'
    EXCEPT SELECT * FROM gold_firm_scorecard
)
SELECT changed.*, if(earlier.recalls IS NULL, 'inserted', 'updated') AS change_kind
FROM changed LEFT JOIN gold_firm_scorecard earlier USING (firm_key, initiated_year)
