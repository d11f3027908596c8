-- uses: cleaned_reports
SELECT ingest_seq, initiated_on, reported_on, classified_on, terminated_on, dates_swapped,
    days_to_report, days_to_classify, initiated_year, initiated_month
FROM cleaned_reports
