-- uses: all_cleaned
WITH remaining AS (
    SELECT * FROM all_cleaned WHERE origin = 'report_feed' AND recall_number IS NOT NULL
    QUALIFY version_at = max(version_at) OVER (PARTITION BY recall_number ORDER BY ingest_seq)
)
SELECT ingest_seq AS feed_seq, recall_number,
    if(row_number() OVER recall = 1, 'first_seen', 'upgrade') AS alert_kind,
    lag(classification) OVER recall AS previous_classification, version_at, firm_key, hazard_tag
FROM remaining WINDOW recall AS (PARTITION BY recall_number ORDER BY ingest_seq)
QUALIFY classification = 'Class I' AND previous_classification IS DISTINCT FROM 'Class I'
