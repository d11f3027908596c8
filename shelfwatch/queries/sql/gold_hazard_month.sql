-- uses: silver_recall
WITH months AS (
    SELECT hazard_tag, initiated_year, initiated_month, count(*) AS recalls,
        count(*) FILTER (is_class_i = 1) AS class_i,
        sum(days_to_classify) AS days, nullif(count(days_to_classify), 0) AS lags
    FROM silver_recall WHERE initiated_on IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (days, lags),
    sign(days) * ((20 * abs(days) + lags) // (2 * lags)) / 10 AS avg_days_to_classify,
    (sum(class_i) OVER (PARTITION BY hazard_tag ORDER BY initiated_year, initiated_month))::BIGINT
        AS class_i_cumulative
FROM months
