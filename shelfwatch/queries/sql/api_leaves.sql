-- uses: api_records
-- Every value of a record that is not an object, under its dotted path.
WITH RECURSIVE nodes(page_id, record_no, path, value) AS (
    SELECT page_id, record_no, NULL::VARCHAR, record FROM api_records
    UNION ALL
    SELECT page_id, record_no, concat_ws('.', path, child.key), coalesce(child.value, 'null'::JSON)
    FROM (SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS child
          FROM nodes WHERE json_type(value) = 'OBJECT')
)
SELECT *, json_type(value) AS kind FROM nodes WHERE kind != 'OBJECT'
