-- uses: silver_recall, audit_date
SELECT firm_key, count(*) AS ongoing, count(terminated_on) AS stale, ongoing - stale AS still_open,
    count(*) FILTER (terminated_on IS NULL AND is_class_i = 1) AS open_class_i,
    count(*) FILTER (terminated_on IS NULL AND audit_day - initiated_on > 365) AS open_over_year,
    (max(audit_day - initiated_on) FILTER (terminated_on IS NULL))::INT AS oldest_open_days
FROM silver_recall, audit_date WHERE status = 'Ongoing' GROUP BY firm_key
