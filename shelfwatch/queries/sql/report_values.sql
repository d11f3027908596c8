-- uses: raw_json_replay
-- One row per report and field, nulls included.
SELECT * FROM raw_json_replay
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (ingest_seq))))
