-- uses: all_cleaned
WITH newest AS (
    SELECT * FROM all_cleaned WHERE origin = 'report_feed' AND recall_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY version_at DESC, ingest_seq DESC) = 1
), reach AS (
    SELECT recall_number, is_class_i, is_nationwide, unnest(states) AS state
    FROM newest WHERE status = 'Ongoing' AND terminated_on IS NULL
)
SELECT state, count(recall_number) AS open_recalls,
    count(*) FILTER (is_class_i = 1) AS open_class_i,
    count(*) FILTER (is_nationwide = 0) AS open_listed,
    (2000000 * open_recalls + pop_k) // nullif(2 * pop_k, 0) / 1000 AS open_per_million
FROM state_population LEFT JOIN reach USING (state) GROUP BY state, pop_k
