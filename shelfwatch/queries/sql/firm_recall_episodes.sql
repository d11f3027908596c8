-- uses: silver_recall
WITH gaps AS (
    SELECT *, initiated_on - lag(initiated_on) OVER (PARTITION BY firm_key, hazard_tag ORDER BY initiated_on)
        AS gap
    FROM silver_recall WHERE initiated_on IS NOT NULL AND firm_key != 'UNKNOWN'
), numbered AS (
    SELECT *, (count(*) FILTER (gap IS NULL OR gap > 90)
        OVER (PARTITION BY firm_key, hazard_tag ORDER BY initiated_on))::INT AS episode_no
    FROM gaps
), episodes AS (
    SELECT firm_key, hazard_tag, episode_no, min(initiated_on) AS started_on,
        max(initiated_on) AS ended_on, count(*) AS recalls, count(*) FILTER (is_class_i = 1) AS class_i
    FROM numbered GROUP BY ALL
)
SELECT *, (started_on - lag(ended_on) OVER (PARTITION BY firm_key, hazard_tag ORDER BY episode_no))::INT
    AS quiet_days
FROM episodes
