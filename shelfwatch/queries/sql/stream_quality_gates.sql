-- uses: cleaned_reports
WITH weeks AS (
    SELECT date_trunc('week', landed_at)::DATE AS week_start,
        unnest(['pct_missing_init_date', 'pct_stale_ongoing', 'pct_unparsed_exposure', 'class_i_share'])
            AS name,
        count(*) AS reports,
        unnest([count(*) FILTER (initiated_on IS NULL), count(*) FILTER (is_stale_ongoing = 1),
                count(*) FILTER (len(states) = 0), count(*) FILTER (is_class_i = 1)]) AS hits,
        unnest([8, 15, 20, 5])::DOUBLE AS threshold
    FROM cleaned_reports GROUP BY week_start
)
SELECT week_start, name, reports, hits, 100 * hits / reports AS value, threshold,
    if(name = 'class_i_share', value >= threshold, value <= threshold) AS passed
FROM weeks
