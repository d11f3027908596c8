-- uses: loaded_recalls
SELECT recall_number, unnest(states) AS state,
    if(is_nationwide = 1, 'nationwide', 'listed') AS exposure_basis
FROM loaded_recalls
UNION ALL
SELECT recall_number, NULL, 'unparsed' FROM loaded_recalls WHERE len(states) = 0
