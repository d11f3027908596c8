-- uses: exposed_recalls
SELECT state, pop_k, initiated_year,
    count(*) AS recall_exposures,
    count(*) FILTER (is_class_i = 1) AS class_i_exposures,
    count(*) FILTER (exposure_basis = 'listed') AS listed_exposures,
    (2000000 * recall_exposures + pop_k) // nullif(2 * pop_k, 0) / 1000 AS exposures_per_million,
    (2000000 * class_i_exposures + pop_k) // nullif(2 * pop_k, 0) / 1000 AS class_i_per_million
FROM exposed_recalls JOIN state_population USING (state)
WHERE initiated_on IS NOT NULL
GROUP BY state, pop_k, initiated_year
