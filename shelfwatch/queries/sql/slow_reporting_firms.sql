-- uses: silver_recall
WITH measured AS (
    SELECT * FROM silver_recall WHERE days_to_report IS NOT NULL
), limits AS (
    SELECT initiated_year, list_sort(list(days_to_report))[(9 * count(*) + 9) // 10] AS p90
    FROM measured GROUP BY initiated_year
)
SELECT firm_key, count(*) AS measured,
    list_sort(list(days_to_report))[(count(*) + 1) // 2] AS median_days,
    max(days_to_report) AS max_days,
    count(*) FILTER (days_to_report > p90) AS slow_recalls,
    slow_recalls / count(*) AS slow_share
FROM measured JOIN limits USING (initiated_year) GROUP BY firm_key
