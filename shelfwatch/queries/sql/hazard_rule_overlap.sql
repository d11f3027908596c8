-- uses: loaded_recalls
WITH hits AS (
    SELECT hazard_tag, is_class_i, count(*) OVER (PARTITION BY hazard_tag) AS total,
        unnest(rule_hits) AS matched_tag
    FROM loaded_recalls
)
SELECT hazard_tag, matched_tag, count(*) AS recalls, count(*) FILTER (is_class_i = 1) AS class_i,
    recalls / total AS share
FROM hits WHERE matched_tag IS NOT NULL GROUP BY hazard_tag, matched_tag, total
