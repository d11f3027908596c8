-- uses: gold_hazard_month
WITH means AS (
    SELECT hazard_tag, avg(avg_days_to_classify::DECIMAL(18, 1)) AS avg_days_to_classify,
        count(avg_days_to_classify) AS months
    FROM gold_hazard_month GROUP BY hazard_tag
)
SELECT (row_number() OVER (ORDER BY avg_days_to_classify DESC NULLS LAST, hazard_tag))::INT AS lag_rank, *
FROM means QUALIFY lag_rank <= 10
