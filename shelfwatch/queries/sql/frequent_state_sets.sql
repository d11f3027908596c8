-- uses: exposed_recalls
-- Grows each frequent set by one later state at a time, carrying the incidents that contain it.
WITH RECURSIVE reach AS (
    SELECT DISTINCT event_id, state FROM exposed_recalls
    WHERE exposure_basis = 'listed' AND event_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT event_id) AS n FROM reach
), grown(states, event_id) AS (
    SELECT [state], event_id FROM reach
    UNION ALL
    SELECT list_append(states, state), event_id FROM grown JOIN reach USING (event_id), total
    WHERE state > states[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY states, state) >= greatest(n, 1000)
)
SELECT array_to_string(states, ',') AS state_set, len(states)::INT AS set_size,
    count(*) AS incidents, incidents / n AS support
FROM grown, total WHERE len(states) >= 2 GROUP BY states, n
