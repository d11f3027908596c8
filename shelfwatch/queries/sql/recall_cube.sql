-- uses: silver_recall
SELECT grouping(initiated_year, hazard_tag, class_rank, is_nationwide)::INT AS rolled_up,
    initiated_year, hazard_tag, class_rank, is_nationwide, count(*) AS recalls,
    count(DISTINCT firm_key) AS firms, sum(is_stale_ongoing)::BIGINT AS stale_ongoing,
    avg(days_to_report) AS avg_days_to_report
FROM silver_recall GROUP BY CUBE (initiated_year, hazard_tag, class_rank, is_nationwide)
HAVING recalls > 0
