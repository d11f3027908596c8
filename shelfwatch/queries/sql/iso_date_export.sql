-- uses: silver_recall
SELECT recall_number, strftime(COLUMNS('_on$'), '%Y-%m-%d') FROM silver_recall
