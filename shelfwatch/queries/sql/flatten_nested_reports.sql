-- uses: flat_nested_reports
SELECT record_id, recall_number, event_id, classification, status,
    recalling_firm AS recalling_firm_raw, city, state AS firm_state, country, product_description,
    product_quantity, reason_for_recall, distribution_pattern, NULL::VARCHAR AS voluntary_mandated,
    recall_initiation_date, report_date, center_classification_date, termination_date, code_info,
    postal_code, brands
FROM flat_nested_reports
