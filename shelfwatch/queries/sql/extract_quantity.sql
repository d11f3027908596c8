-- uses: cleaned_reports
SELECT ingest_seq, qty_cases FROM cleaned_reports
