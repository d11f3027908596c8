-- uses: gold_state_year
WITH listed AS (
    SELECT state, initiated_year, count(*) FILTER (exposure_basis = 'listed' AND is_class_i = 1) AS listed_class_i
    FROM exposed_recalls GROUP BY ALL
), rates AS (
    SELECT *, (2000000 * listed_class_i + pop_k) // nullif(2 * pop_k, 0) / 1000 AS rate
    FROM gold_state_year JOIN listed USING (state, initiated_year)
)
SELECT state, initiated_year, pop_k, listed_exposures, listed_class_i, rate AS listed_class_i_per_million,
    if(pop_k = 0, NULL, rank() OVER (PARTITION BY initiated_year ORDER BY rate DESC))::INT AS listed_rank,
    if(pop_k = 0, NULL, rank() OVER (PARTITION BY initiated_year ORDER BY class_i_per_million DESC))::INT
        AS overall_rank
FROM rates
