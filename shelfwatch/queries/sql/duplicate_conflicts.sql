-- uses: report_values
WITH numbers AS (
    SELECT recall_number, count(*) AS reports, min(ingest_seq) AS kept_seq, max(ingest_seq) AS last_seq,
        count(DISTINCT [*COLUMNS(* EXCLUDE (ingest_seq))]) AS distinct_versions
    FROM raw_json_replay GROUP BY recall_number HAVING reports > 1
), conflicts AS (
    SELECT kept_seq, list_sort(list(DISTINCT kept.field_name)) AS fields
    FROM numbers
    JOIN recall_reports report ON report.recall_number IS NOT DISTINCT FROM numbers.recall_number
    JOIN report_values other ON other.ingest_seq = report.ingest_seq
    JOIN report_values kept ON kept.ingest_seq = kept_seq AND kept.field_name = other.field_name
    WHERE kept.value IS DISTINCT FROM other.value
    GROUP BY kept_seq
)
SELECT numbers.*, coalesce(fields, []) AS conflicting_fields
FROM numbers LEFT JOIN conflicts USING (kept_seq)
