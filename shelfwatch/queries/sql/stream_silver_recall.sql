-- uses: silver_recall
SELECT * FROM silver_recall
