-- uses: all_cleaned
-- The first report of each recall once the feed is merged.
SELECT * FROM all_cleaned QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY arrival) = 1
