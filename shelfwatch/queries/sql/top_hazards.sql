-- uses: gold_hazard_month
SELECT (row_number() OVER (ORDER BY sum(recalls) DESC, hazard_tag))::INT AS hazard_rank,
    hazard_tag, sum(recalls)::BIGINT AS hazard_total
FROM gold_hazard_month GROUP BY hazard_tag
QUALIFY hazard_rank <= 6
