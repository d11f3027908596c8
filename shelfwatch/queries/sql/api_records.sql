-- The JSON of every record on a readable page.
SELECT page_id, generate_subscripts(records, 1)::BIGINT AS record_no, unnest(records) AS record
FROM (SELECT page_id, json_extract(if(json_valid(body), body, '{}'), '$.results[*]') AS records
      FROM api_pages)
