-- uses: all_cleaned
SELECT recall_number, origin, ingest_seq AS source_seq, version_at,
    count(*) OVER (PARTITION BY recall_number) AS versions,
    status, classification, firm_key, hazard_tag, qty_cases, initiated_on, terminated_on
FROM all_cleaned WHERE recall_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY version_at DESC, arrival DESC) = 1
