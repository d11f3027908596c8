-- uses: silver_recall
WITH RECURSIVE citations AS (
    SELECT DISTINCT * FROM (
        SELECT recall_number AS citing,
            unnest(regexp_extract_all(reason_for_recall, 'F-[0-9]+-[0-9]+')) AS cited
        FROM silver_recall
    ) WHERE citing != cited AND cited IN (SELECT recall_number FROM silver_recall)
), traced(recall_number, root_number, depth) USING KEY (recall_number) AS (
    SELECT DISTINCT cited, cited, 0 FROM citations WHERE cited NOT IN (SELECT citing FROM citations)
    UNION ALL
    SELECT citing, min(root_number), min(depth) + 1
    FROM traced JOIN citations ON cited = recall_number
    WHERE citing NOT IN (SELECT recall_number FROM recurring.traced)
    GROUP BY citing
), nodes(recall_number) AS (
    SELECT citing FROM citations UNION SELECT cited FROM citations
)
SELECT recall_number, root_number, depth,
    nullif(count(root_number) OVER (PARTITION BY root_number), 0) AS cascade_size,
    (SELECT count(*) FROM citations WHERE cited = recall_number) AS cited_by
FROM nodes LEFT JOIN traced USING (recall_number)
