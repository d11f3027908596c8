-- uses: gold_hazard_month
SELECT * FROM gold_hazard_month
