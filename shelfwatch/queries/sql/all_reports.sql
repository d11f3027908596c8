-- Bulk reports and distinct feed messages, numbered by arrival.
SELECT *, row_number() OVER (ORDER BY origin = 'report_feed', ingest_seq) AS arrival
FROM (
    SELECT 'recall_reports' AS origin, landed_at AS version_at, * FROM recall_reports
    UNION ALL BY NAME
    SELECT DISTINCT 'report_feed' AS origin, coalesce(published_at, landed_at) AS version_at,
           feed_seq AS ingest_seq, * EXCLUDE (feed_seq)
    FROM report_feed
)
