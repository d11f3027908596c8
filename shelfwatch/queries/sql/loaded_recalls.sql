-- uses: merged_recalls
-- The first report of each recall before the feed.
SELECT * FROM merged_recalls WHERE origin = 'recall_reports'
