-- uses: loaded_recalls
SELECT recall_number, initiated_year, hazard_tag AS old_tag,
    coalesce(
        rule_hits[1], if(reason LIKE '%monocytogenes%', 'listeria', NULL),
        list_any_value(rule_hits[2:3]), if(reason LIKE '%escherichia%', 'ecoli', NULL),
        rule_hits[4], if(reason LIKE '%botulism%', 'botulinum', NULL),
        list_any_value(rule_hits[5:8]), if(reason LIKE '%undeclared sesame%', 'allergen_other', NULL),
        hazard_tag) AS new_tag
FROM loaded_recalls WHERE new_tag != old_tag
