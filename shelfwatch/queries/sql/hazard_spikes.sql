-- uses: gold_hazard_month
WITH months AS (
    SELECT *, make_date(initiated_year, initiated_month, 1) AS period,
        min(period) OVER (PARTITION BY hazard_tag) AS first_period
    FROM gold_hazard_month
), baselines AS (
    SELECT judged.hazard_tag, judged.period, judged.recalls, judged.class_i,
        coalesce(earlier.recalls, 0) AS n
    FROM months judged
    JOIN range(1, 13) AS steps(back) ON judged.period >= judged.first_period + INTERVAL 12 MONTH
    LEFT JOIN months earlier
        ON earlier.hazard_tag = judged.hazard_tag AND earlier.period = judged.period - to_months(back)
)
SELECT hazard_tag, period, recalls, class_i, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_sd
FROM baselines GROUP BY ALL
HAVING recalls >= 5 AND recalls > baseline_mean + 3 * baseline_sd + 1e-9
