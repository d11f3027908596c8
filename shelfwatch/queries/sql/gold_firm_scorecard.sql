-- uses: staged_scorecards
SELECT * EXCLUDE (stage) FROM staged_scorecards WHERE stage = 'before'
