-- uses: loaded_recalls
WITH products AS (
    SELECT *, trim(regexp_replace(lower(product_description), '[^a-z0-9]+', ' ', 'g')) AS product_key
    FROM loaded_recalls
    WHERE initiated_on IS NOT NULL AND recall_number IS NOT NULL AND firm_key != 'UNKNOWN'
)
SELECT recall_number, arg_min(recall_number, ingest_seq) OVER product AS original_number, firm_key,
    initiated_on, count(*) OVER product AS group_size
FROM products WHERE product_key != ''
WINDOW product AS (PARTITION BY firm_key, initiated_on, product_key)
QUALIFY recall_number != original_number
