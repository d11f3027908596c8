-- uses: firm_watchlist
SELECT watch_rank, firm_key, example_name, firm_flag, initiated_year, recalls_rolling_3yr,
    class_i_pct, n_name_variants, watch_rank <= 8 AS in_memo
FROM firm_watchlist WHERE watch_rank <= 12
