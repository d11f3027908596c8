-- uses: cleaned_reports
SELECT ingest_seq, is_nationwide, states FROM cleaned_reports
