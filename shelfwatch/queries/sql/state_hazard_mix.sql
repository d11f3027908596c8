-- uses: exposed_recalls
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY state) AS state_total,
        count(*) OVER (PARTITION BY hazard_tag) / count(*) OVER () AS overall_share
    FROM exposed_recalls WHERE exposure_basis = 'listed'
)
SELECT state, hazard_tag, count(*) AS exposures, count(*) FILTER (is_class_i = 1) AS class_i_exposures,
    exposures / state_total AS state_share, state_share / overall_share AS lift,
    (row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, hazard_tag))::INT AS hazard_rank
FROM listed GROUP BY state, hazard_tag, state_total, overall_share
