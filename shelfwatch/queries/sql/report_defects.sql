-- uses: cleaned_reports
WITH checked AS (
    SELECT ingest_seq, recall_number, [
        if(coalesce(recall_number, '') = '', 'no_number', NULL),
        if(ingest_seq > min(ingest_seq) OVER (PARTITION BY recall_number), 'repeat', NULL),
        if(firm_key = 'UNKNOWN', 'unknown_firm', NULL),
        if(initiated_on IS NULL, 'undated', NULL),
        if(list_count([recall_initiation_date, report_date, center_classification_date, termination_date])
           > list_count([initiated_on, reported_on, classified_on, terminated_on]), 'bad_date', NULL),
        if(dates_swapped, 'inverted_dates', NULL),
        if(class_rank IS NULL, 'unranked', NULL),
        if(is_stale_ongoing = 1, 'stale_ongoing', NULL),
        if(len(states) = 0, 'unparsed_distribution', NULL)
    ] AS findings
    FROM cleaned_reports
)
SELECT ingest_seq, recall_number, [found FOR found IN findings IF found IS NOT NULL] AS defects
FROM checked WHERE list_count(findings) > 0
