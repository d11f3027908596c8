-- uses: gold_state_year
SELECT (row_number() OVER (ORDER BY class_i_per_million DESC NULLS LAST, state))::INT AS burden_rank,
    state, initiated_year, pop_k, class_i_exposures, class_i_per_million
FROM gold_state_year
WHERE initiated_year = (SELECT max(initiated_year) FROM gold_state_year)
QUALIFY burden_rank <= 15
