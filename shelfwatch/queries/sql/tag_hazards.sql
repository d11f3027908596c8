-- uses: cleaned_reports
SELECT ingest_seq, hazard_tag FROM cleaned_reports
