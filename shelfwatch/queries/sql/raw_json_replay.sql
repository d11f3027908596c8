SELECT * EXCLUDE (landed_at, _loader) FROM recall_reports
