-- uses: silver_recall
WITH spans AS (
    SELECT hazard_tag, is_class_i, date_trunc('month', initiated_on) AS opens,
        date_trunc('month', terminated_on) AS closes
    FROM silver_recall
    WHERE initiated_on IS NOT NULL AND (terminated_on IS NULL OR terminated_on >= initiated_on)
), calendar AS (
    SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 MONTH))::DATE AS period FROM spans
)
SELECT hazard_tag, period,
    count(*) FILTER (opens = period) AS opened,
    count(*) FILTER (closes = period) AS closed,
    count(*) FILTER (is_open) AS open_at_end,
    count(*) FILTER (is_open AND is_class_i = 1) AS class_i_open
FROM (SELECT *, opens <= period AND coalesce(closes > period, true) AS is_open FROM spans, calendar)
GROUP BY ALL
