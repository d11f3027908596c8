-- uses: cleaned_reports
WITH sides AS (
    SELECT * FROM cleaned_reports, (VALUES ('then'), ('now')) AS sides(side)
    WHERE side = 'now' OR landed_at < TIMESTAMP '2025-10-01'
    QUALIFY row_number() OVER (PARTITION BY side, recall_number ORDER BY ingest_seq) = 1
)
SELECT hazard_tag, initiated_year,
    count(*) FILTER (side = 'then') AS recalls_then,
    count(*) FILTER (side = 'then' AND is_class_i = 1) AS class_i_then,
    count(*) FILTER (side = 'now') AS recalls_now,
    count(*) FILTER (side = 'now' AND is_class_i = 1) AS class_i_now,
    recalls_now - recalls_then AS restated_by
FROM sides WHERE initiated_on IS NOT NULL GROUP BY hazard_tag, initiated_year
