-- uses: report_values
WITH counts AS (SELECT field_name, value, count(*) AS n FROM report_values GROUP BY ALL)
SELECT field_name,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_values,
    coalesce(max(n) FILTER (value = ''), 0) AS empty_values,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY value IS NULL, n DESC, value) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts GROUP BY field_name
