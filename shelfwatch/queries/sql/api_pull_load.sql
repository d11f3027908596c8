-- uses: api_results_scan
WITH pages AS (
    SELECT pull_id, page_skip, page_id,
        NOT coalesce(json_type(if(json_valid(body), body, NULL)) = 'OBJECT', false) AS is_broken,
        page_id NOT IN (SELECT page_id FROM api_records) AS is_stop
    FROM api_pages
), reached AS (
    SELECT * FROM pages
    QUALIFY sum(is_stop::INT) OVER (PARTITION BY pull_id ORDER BY page_skip, page_id) = is_stop::INT
)
SELECT pull_id, count(DISTINCT page_id) FILTER (NOT is_stop) AS pages_read,
    count(record_no) AS records, count(DISTINCT recall_number) AS distinct_recalls,
    CASE WHEN bool_or(is_broken) THEN 'failed' WHEN records >= 50 THEN 'accepted' ELSE 'too_small' END
        AS outcome,
    if(outcome = 'accepted', records, 0) AS saved_records
FROM reached LEFT JOIN api_results_scan USING (page_id)
GROUP BY pull_id
