-- uses: loaded_recalls
-- The recalls at two stages: 'before' and 'after' the feed is merged.
SELECT 'before' AS stage, * FROM loaded_recalls
UNION ALL
SELECT 'after', * FROM merged_recalls
