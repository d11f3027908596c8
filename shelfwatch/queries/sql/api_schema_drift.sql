-- uses: api_leaves
WITH pages AS (
    SELECT page_id, date_trunc('month', fetched_at)::DATE AS period FROM api_pages
), months AS (
    SELECT period, count(*) AS month_records FROM api_records JOIN pages USING (page_id) GROUP BY ALL
)
SELECT period, path AS field_path, count(*) AS present,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind = 'VARCHAR') AS string_values,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
    month_records, period = min(period) OVER (PARTITION BY path) AS is_new
FROM api_leaves JOIN pages USING (page_id) JOIN months USING (period)
GROUP BY period, path, month_records
