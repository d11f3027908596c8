-- uses: staged_firms
-- Ratios are rounded in whole numbers, so that exact halves cannot be lost to floating point.
WITH firm_years AS (
    SELECT stage, firm_key, initiated_year, count(*) AS recalls, sum(is_class_i)::BIGINT AS class_i,
        (2000 * class_i + recalls) // (2 * recalls) / 10 AS class_i_pct,
        (20 * sum(days_to_report) + count(days_to_report)) // nullif(2 * count(days_to_report), 0) / 10
            AS avg_days_to_report
    FROM staged_recalls WHERE initiated_on IS NOT NULL GROUP BY stage, firm_key, initiated_year
), trends AS (
    SELECT *,
        recalls + lag(recalls, 1, 0) OVER firm + lag(recalls, 2, 0) OVER firm AS recalls_rolling_3yr,
        lag(recalls) OVER firm AS prev_year_recalls
    FROM firm_years WINDOW firm AS (PARTITION BY stage, firm_key ORDER BY initiated_year)
)
SELECT *,
    if(recalls_rolling_3yr >= 12,
       if(100 * class_i >= 40 * recalls, 'chronic_high_severity', 'chronic'),
       if(100 * class_i >= 50 * recalls, 'acute_severe', 'watch')) AS firm_flag
FROM staged_firms JOIN trends USING (stage, firm_key)
