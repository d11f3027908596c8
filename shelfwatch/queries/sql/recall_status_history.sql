-- uses: all_reports
WITH marked AS (
    SELECT *, [status, classification] IS DISTINCT FROM lag([status, classification])
        OVER (PARTITION BY recall_number ORDER BY version_at, arrival) AS starts
    FROM all_reports WHERE recall_number IS NOT NULL
), numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY recall_number ORDER BY version_at, arrival))::INT
        AS period_no
    FROM marked
), periods AS (
    SELECT recall_number, period_no, status, classification, count(*) AS versions,
        min(version_at) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY recall_number ORDER BY period_no) AS valid_to,
    valid_to IS NULL AS is_current
FROM periods
