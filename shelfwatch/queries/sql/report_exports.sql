-- uses: firm_watchlist, gold_firm_scorecard, gold_state_year, gold_hazard_month, gate_results
SELECT 'firm_watchlist' AS report, watch_rank AS row_no, firm_key AS row_key FROM firm_watchlist
UNION ALL
SELECT 'firm_scorecard_full',
    row_number() OVER (ORDER BY initiated_year DESC, recalls_rolling_3yr DESC, firm_key),
    concat_ws('|', firm_key, initiated_year)
FROM gold_firm_scorecard
UNION ALL
SELECT 'state_year',
    row_number() OVER (ORDER BY initiated_year, class_i_per_million DESC NULLS LAST, state),
    concat_ws('|', state, initiated_year)
FROM gold_state_year
UNION ALL
SELECT 'hazard_month',
    row_number() OVER (ORDER BY initiated_year, initiated_month, hazard_tag),
    concat_ws('|', hazard_tag, initiated_year, initiated_month)
FROM gold_hazard_month
UNION ALL
SELECT 'quality_gates', position, name FROM gate_results
