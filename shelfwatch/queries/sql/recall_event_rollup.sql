-- uses: loaded_recalls
SELECT event_id, count(*) AS recalls, count(DISTINCT firm_key) AS firms,
    min(class_rank) AS worst_class_rank, min(initiated_on) AS first_initiated_on,
    max(reported_on) AS last_reported_on, sum(qty_cases) AS qty_cases,
    list_sort(list(DISTINCT hazard_tag)) AS hazard_tags,
    list_unique(flatten(list(states)))::INT AS states_reached,
    count(terminated_on) = count(*) AS all_terminated
FROM loaded_recalls WHERE event_id IS NOT NULL GROUP BY event_id
