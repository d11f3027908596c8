-- uses: quality_snapshot, top_firms, top_state_burden
SELECT recalls AS silver_recalls, distinct_firms, class_i, stale_ongoing,
    round_even(avg_name_variants, 2) AS avg_name_variants,
    example_name AS top_firm, firm_flag AS top_firm_flag, recalls_rolling_3yr AS top_firm_3yr,
    state AS worst_state, top_state_burden.initiated_year AS worst_state_year,
    class_i_per_million AS worst_state_class_i_per_m
FROM quality_snapshot
LEFT JOIN top_firms ON watch_rank = 1
LEFT JOIN top_state_burden ON burden_rank = 1
