-- uses: api_leaves
WITH flat AS (
    SELECT page_id, record_no, map(list(split_part(path, '.', -1)), list(value ->> '$')) AS f
    FROM api_leaves GROUP BY ALL
)
SELECT page_id, record_no, f.recall_number, f.event_id, f.classification, f.status, f.recalling_firm,
    f.city, f.state, f.country, f.product_description, f.product_quantity, f.reason_for_recall,
    f.distribution_pattern, f.voluntary_mandated, f.recall_initiation_date, f.report_date,
    f.center_classification_date, f.termination_date, f.code_info, f.product_type
FROM api_records LEFT JOIN flat USING (page_id, record_no)
