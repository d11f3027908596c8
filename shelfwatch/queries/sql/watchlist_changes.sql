-- uses: staged_watchlists
WITH ranked AS (SELECT * FROM staged_watchlists JOIN flag_order USING (firm_flag))
SELECT a.firm_key,
    CASE WHEN b.priority IS NULL THEN 'new' WHEN a.priority < b.priority THEN 'escalated' ELSE 'eased' END
        AS movement,
    b.firm_flag AS flag_before, a.firm_flag AS flag_after,
    b.recalls_rolling_3yr AS rolling_before, a.recalls_rolling_3yr AS rolling_after,
    b.watch_rank AS rank_before, a.watch_rank AS rank_after
FROM ranked a LEFT JOIN ranked b ON b.firm_key = a.firm_key AND b.stage = 'before'
WHERE a.stage = 'after' AND a.firm_flag IS DISTINCT FROM b.firm_flag
