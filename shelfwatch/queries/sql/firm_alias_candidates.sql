-- uses: silver_firm
SELECT a.firm_key AS key_a, b.firm_key AS key_b, a.firm_state,
    CASE WHEN starts_with(key_b, key_a || ' ') THEN 'prefix'
         WHEN ends_with(key_a, ' dba ' || key_b) OR ends_with(key_b, ' dba ' || key_a) THEN 'dba'
         WHEN abs(length(key_a) - length(key_b)) > 2 THEN NULL
         WHEN levenshtein(key_a, key_b) <= 2 THEN 'typo' END AS link_kind
FROM silver_firm a JOIN silver_firm b ON a.firm_state = b.firm_state AND a.firm_key < b.firm_key
WHERE 'UNKNOWN' NOT IN (key_a, key_b) AND link_kind IS NOT NULL
