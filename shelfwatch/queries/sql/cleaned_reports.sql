-- uses: all_cleaned
SELECT * FROM all_cleaned WHERE origin = 'recall_reports'
