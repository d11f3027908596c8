-- uses: quality_snapshot
WITH gates AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS position,
        unnest(['pct_missing_init_date', 'pct_stale_ongoing', 'pct_unparsed_exposure',
                'avg_name_variants', 'class_i_share']) AS name,
        unnest([100 * missing_init_date / n, 100 * stale_ongoing / n, 100 * unparsed_exposure / n,
                avg_name_variants, 100 * class_i / n]) AS value,
        unnest([8, 15, 20, 1.05, 5])::DOUBLE AS threshold,
        unnest(['<=', '<=', '<=', '>=', '>=']) AS comparator
    FROM (SELECT *, greatest(recalls, 1) AS n FROM quality_snapshot)
)
SELECT *, coalesce(if(comparator = '<=', value <= threshold, value >= threshold), false) AS passed
FROM gates
