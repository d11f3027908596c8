-- uses: gold_hazard_month
WITH totals AS (
    SELECT hazard_tag, sum(recalls) AS total, unnest(range(1, 13))::INT AS initiated_month
    FROM gold_hazard_month GROUP BY hazard_tag
), months AS (
    SELECT hazard_tag, initiated_month, total, coalesce(sum(recalls), 0)::BIGINT AS recalls,
        count(initiated_year) AS active_years
    FROM totals LEFT JOIN gold_hazard_month USING (hazard_tag, initiated_month) GROUP BY ALL
)
SELECT * EXCLUDE (total), 12 * recalls / total AS seasonal_index,
    row_number() OVER (PARTITION BY hazard_tag ORDER BY recalls DESC, initiated_month) = 1 AS is_peak
FROM months
