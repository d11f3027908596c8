-- uses: all_reports, state_codes
-- Every report and feed message with all derived columns, before deduplication.
WITH parsed AS (
    SELECT *,
        [CASE WHEN length(digits) = 8 AND digits[1:4] BETWEEN '1990' AND '2030'
              THEN try_cast(digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] AS DATE) END
         FOR digits IN [regexp_replace(field, '[^0-9]', '', 'g') FOR field IN
             [recall_initiation_date, report_date, center_classification_date, termination_date]]
        ] AS dates,
        -- Unicode lower-cases a dotted capital I to two characters; DuckDB would drop the dot.
        lower(replace(recalling_firm, 'İ', 'i' || chr(775))) AS name,
        -- Doubling every separator lets two legal forms in a row each have one of their own.
        regexp_replace(replace(name, '&', ' and '), '([^\pL\pN_])', '\1\1', 'g') AS spaced_name,
        coalesce(regexp_matches(lower(distribution_pattern),
            'nation[- ]?wide|throughout the (united states|us)($|[^\pL\pN_])'), false) AS nationwide,
        regexp_extract_all(upper(coalesce(distribution_pattern, '')), '[\pL\pN_]+') AS words,
        lower(reason_for_recall) AS reason,
        [if(reason LIKE '%listeria%', 'listeria', NULL),
         if(reason LIKE '%salmonella%', 'salmonella', NULL),
         if(regexp_matches(reason, 'o157|e\.?[\pZ\t-\r\x85]*coli'), 'ecoli', NULL),
         if(reason LIKE '%botulin%', 'botulinum', NULL),
         if(regexp_matches(reason, 'undeclared milk|milk allergen'), 'allergen_milk', NULL),
         if(regexp_matches(reason, 'undeclared peanut|peanut allergen'), 'allergen_peanut', NULL),
         if(reason LIKE '%undeclared egg%', 'allergen_egg', NULL),
         if(regexp_matches(reason, 'undeclared (soy|wheat|tree nut|sulfite|allergen)'),
            'allergen_other', NULL),
         if(reason LIKE '%metal%', 'foreign_metal', NULL),
         if(reason LIKE '%plastic%', 'foreign_plastic', NULL),
         if(regexp_matches(reason, 'mould|(^|[^\pL\pN_])mold($|[^\pL\pN_])'), 'mold', NULL),
         if(regexp_matches(reason, 'mislabel|net weight|expiration|color additive'), 'label', NULL)
        ] AS rule_hits
    FROM all_reports, state_codes
)
SELECT * EXCLUDE (dates, name, spaced_name, nationwide, words, codes),
    recalling_firm AS recalling_firm_raw,
    state AS firm_state,
    coalesce(nullif(trim(regexp_replace(regexp_replace(spaced_name,
        '(^|[^\pL\pN_])(incorporated|inc|l(\.\.)?l(\.\.)?c|l(\.\.)?p|corp|corporation|co|company|ltd)'
        || '($|[^\pL\pN_])', ' ', 'g'), '[^a-z0-9]+', ' ', 'g')), ''), 'UNKNOWN') AS firm_key,
    coalesce(dates[1] > dates[2], false) AS dates_swapped,
    if(dates_swapped, dates[2], dates[1]) AS initiated_on,
    if(dates_swapped, dates[1], dates[2]) AS reported_on,
    dates[3] AS classified_on,
    dates[4] AS terminated_on,
    (reported_on - initiated_on)::INT AS days_to_report,
    (classified_on - reported_on)::INT AS days_to_classify,
    year(initiated_on)::INT AS initiated_year,
    month(initiated_on)::INT AS initiated_month,
    CASE classification WHEN 'Class I' THEN 1 WHEN 'Class II' THEN 2 WHEN 'Class III' THEN 3 END
        AS class_rank,
    if(classification = 'Class I', 1, 0) AS is_class_i,
    if(status = 'Ongoing' AND terminated_on IS NOT NULL, 1, 0) AS is_stale_ongoing,
    try_cast(replace(regexp_extract(product_quantity, '[0-9][0-9,]*'), ',', '') AS DOUBLE) AS qty_cases,
    nationwide::INT AS is_nationwide,
    CASE WHEN nationwide THEN codes ELSE list_filter(words,
        lambda word, i: list_contains(codes, word) AND list_position(words, word) = i) END AS states,
    if(reason IS NULL, 'unspecified', coalesce(list_any_value(rule_hits), 'other')) AS hazard_tag
FROM parsed
