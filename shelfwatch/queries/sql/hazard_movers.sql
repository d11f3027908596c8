-- uses: gold_hazard_month
WITH aged AS (
    SELECT *, (max(12 * initiated_year + initiated_month) OVER () - 12 * initiated_year - initiated_month)
        // 12 AS years_ago
    FROM gold_hazard_month
)
SELECT hazard_tag,
    sum(if(years_ago = 0, recalls, 0))::BIGINT AS recent_recalls,
    sum(if(years_ago = 1, recalls, 0))::BIGINT AS prior_recalls,
    sum(if(years_ago = 0, class_i, 0))::BIGINT AS recent_class_i,
    sum(if(years_ago = 1, class_i, 0))::BIGINT AS prior_class_i,
    100 * (recent_recalls - prior_recalls) / nullif(prior_recalls, 0) AS change_pct,
    (row_number() OVER (ORDER BY abs(recent_recalls - prior_recalls) DESC, hazard_tag))::INT AS mover_rank
FROM aged WHERE years_ago < 2 GROUP BY hazard_tag
