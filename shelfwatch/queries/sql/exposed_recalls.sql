-- uses: silver_exposure, silver_recall
-- Each exposure that has a state, with its numbered recall.
SELECT * FROM silver_exposure JOIN silver_recall USING (recall_number) WHERE state IS NOT NULL
