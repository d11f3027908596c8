-- uses: silver_incremental_load
SELECT * EXCLUDE (origin) FROM silver_incremental_load WHERE origin = 'recall_reports'
