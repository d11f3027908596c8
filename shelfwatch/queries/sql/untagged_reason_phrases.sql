-- uses: silver_recall
WITH reasons AS (
    SELECT hazard_tag, is_class_i, regexp_extract_all(lower(reason_for_recall), '[a-z]+') AS words
    FROM silver_recall
), phrases AS (
    SELECT hazard_tag, is_class_i,
        unnest(list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
            AS phrase
    FROM reasons
), counts AS (
    SELECT phrase, count(*) FILTER (hazard_tag = 'other') AS untagged_recalls,
        count(*) FILTER (hazard_tag = 'other' AND is_class_i = 1) AS untagged_class_i,
        count(*) AS all_recalls
    FROM phrases GROUP BY phrase HAVING 5 * untagged_recalls >= 4 * all_recalls
)
SELECT (row_number() OVER (ORDER BY untagged_recalls DESC, phrase))::INT AS phrase_rank, *
FROM counts QUALIFY phrase_rank <= 100
