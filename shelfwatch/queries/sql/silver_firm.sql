-- uses: staged_firms
SELECT * EXCLUDE (stage) FROM staged_firms WHERE stage = 'before'
