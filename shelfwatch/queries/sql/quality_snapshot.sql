-- uses: loaded_recalls
SELECT count(*) AS recalls,
    count(*) - count(initiated_on) AS missing_init_date,
    count(*) - count(days_to_report) AS missing_report_lag,
    count(*) FILTER (is_stale_ongoing = 1) AS stale_ongoing,
    count(*) FILTER (is_nationwide = 1) AS nationwide,
    count(*) FILTER (is_class_i = 1) AS class_i,
    count(DISTINCT firm_key) AS distinct_firms,
    count(*) FILTER (len(states) = 0) AS unparsed_exposure,
    count(DISTINCT recalling_firm_raw) / nullif(distinct_firms, 0) AS avg_name_variants
FROM loaded_recalls
