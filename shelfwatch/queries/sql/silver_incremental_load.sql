-- uses: merged_recalls
SELECT recall_number, event_id, classification, class_rank, is_class_i, status, is_stale_ongoing,
    firm_key, recalling_firm_raw, firm_state, hazard_tag, reason_for_recall, product_description,
    qty_cases, is_nationwide, initiated_on, reported_on, classified_on, terminated_on,
    days_to_report, days_to_classify, initiated_year, initiated_month, voluntary_mandated, origin
FROM merged_recalls
