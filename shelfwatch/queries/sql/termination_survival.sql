-- uses: silver_recall, audit_date
WITH durations AS (
    SELECT class_rank, coalesce(terminated_on <= audit_day, false) AS has_ended,
        (if(has_ended, terminated_on, audit_day) - initiated_on)::INT AS days_open
    FROM silver_recall, audit_date
    WHERE class_rank IS NOT NULL AND initiated_on <= audit_day
        AND (terminated_on IS NULL OR terminated_on >= initiated_on)
), steps AS (
    SELECT class_rank, days_open, at_risk, count(*) AS ended
    FROM (SELECT *, count(*) OVER (PARTITION BY class_rank ORDER BY days_open DESC) AS at_risk
          FROM durations)
    WHERE has_ended GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY class_rank ORDER BY days_open) AS share_open
FROM steps
