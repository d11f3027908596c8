-- uses: exposed_recalls, silver_firm
SELECT if(firm_key != 'UNKNOWN' AND list_contains(codes, firm.firm_state), firm.firm_state, 'OTHER')
        AS origin_state,
    state AS exposed_state,
    count(*) FILTER (exposure_basis = 'listed') AS listed_exposures,
    count(*) FILTER (exposure_basis = 'nationwide') AS nationwide_exposures,
    count(*) FILTER (is_class_i = 1) AS class_i_exposures,
    count(DISTINCT firm_key) AS firms
FROM exposed_recalls JOIN silver_firm firm USING (firm_key), state_codes GROUP BY ALL
