-- uses: cleaned_reports
SELECT ingest_seq, class_rank, is_class_i, is_nationwide, is_stale_ongoing FROM cleaned_reports
