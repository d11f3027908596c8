-- uses: flat_nested_reports
SELECT 'recall_reports' AS source, ingest_seq AS source_seq,
    * EXCLUDE (ingest_seq, landed_at, _loader), landed_at
FROM recall_reports
UNION ALL BY NAME
SELECT 'report_feed' AS source, * RENAME (feed_seq AS source_seq) FROM report_feed
UNION ALL BY NAME
SELECT 'nested_reports' AS source, * RENAME (record_id AS source_seq) FROM flat_nested_reports
