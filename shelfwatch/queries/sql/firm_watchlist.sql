-- uses: staged_watchlists
SELECT * EXCLUDE (stage) FROM staged_watchlists WHERE stage = 'before'
